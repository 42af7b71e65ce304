"""Planning jobs: packing orders into loads and routing clients into runs."""
