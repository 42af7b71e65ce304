"""DataFrame-to-DataFrame operators of the planner."""
