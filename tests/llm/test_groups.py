"""Near-duplicates, components, shards, tokens, packing, search and address verdicts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from depotflow.llm import byte_bpe, packing, sharding, simhash_dedup, url_filter, vector_search
from depotflow.llm.components import connected_components


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 4), (4, 3)]
    links += [(r.randrange(300, 400), r.randrange(300, 400)) for _ in range(60)]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    real = [(a, b) for a, b in links if a != b]
    assert {x.node: x.root for x in got} == components_of({n for link in real for n in link}, real)
    assert len(got) == len({x.node for x in got})


def plain_simhash(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [simhash_dedup.TREE_SIZE, 0])
def test_near_duplicates_equal_all_pairs(spark, tree_size):
    r = random.Random(1)
    texts = [None, "", " ", "One", "one", "ONE two"]
    for _ in range(25):
        words = [f"w{r.randrange(5000)}" for _ in range(r.choice([3, 40, 400]))]
        for _ in range(r.randrange(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            words[r.randrange(len(words))] = "new"
    docs = spark.createDataFrame([(i * 3 % 1000, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string").repartition(4)
    prints = {i * 3 % 1000: plain_simhash(t or "") for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    got = simhash_dedup.near_duplicates(docs, tree_size=tree_size).collect()
    assert {x.doc_id: x.fingerprint % 2**64 for x in got} == prints
    assert {x.doc_id: x.component_id for x in got} == components_of(prints, links)
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(components_of(prints, links).values()))
    assert kept.columns == docs.columns


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    one, two, three = ("".join(f"{name}{i} " for i in range(60)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (None, one), (1, two), (None, three), (None, three), (4, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(x) for x in simhash_dedup.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (None, three), (3, "")], key=str)


def test_every_choice_of_blocks_leaves_one_untouched():
    r = random.Random(4)
    for n in (10, 10**6, 10**9):
        masks = simhash_dedup.shard_masks(n, 4)
        for _ in range(200):
            changed = sum(1 << b for b in r.sample(range(64), 4))
            assert any(not changed & m for m in masks)


def test_copies_meet_even_if_every_document_has_one(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "CAST(id DIV 2 AS STRING) AS text")
    got = sharding.shard_documents(docs, 8).collect()
    places: dict[int, set] = {}
    for x in got:
        places.setdefault(x.text_crc32, set()).add(x.shard)
    assert {sum(x.shard == s for x in got) for s in range(8)} == {1000}
    assert sum(len(p) > 1 for p in places.values()) < 0.1 * 4000


def test_rows_that_leave_a_full_shard_make_room():
    share, _ = sharding.let_in({(0, 1): 100, (1, 0): 100}, {0: 0, 1: 0})
    assert share == {0: 1, 1: 1}
    share, free = sharding.let_in({(0, 1): 100}, {0: 0, 1: 25})
    assert share[1] == 0.25 and free == {0: 100, 1: 25}


def test_shards_are_level_and_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(300)] + [f"copy {i % 25}" for i in range(200)] + ["hot"] * 250 + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    got = sharding.shard_documents(docs.repartition(5), 8).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for x in got:
        text = texts[x.doc_id] or ""
        assert (x.size, x.text_crc32) == (len(text) + 16, zlib.crc32(text.encode()))
        slots[x.shard].append(x.slot)
        places[text].add(x.shard)
    assert len(got) == len(texts) and len(slots) == 8
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(places[f"copy {i}"]) for i in range(25)) <= 35


def odd_texts():
    r = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", " \n", "\t", "é", "<|endoftext|>", "'s", "12", "!!", "\x85", "\xa0", "日本", "😀"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(14))) for _ in range(3000)]
    words = [" ".join("".join(r.choices("abcdeinorst-", k=r.randrange(1, 99))) for _ in range(9)) for _ in range(99)]
    return [None, "", "a" * 4000, " " * 900, "the " * 3000, *texts, *words]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    import tiktoken

    encode, decode, recode = byte_bpe.bpe_codec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    coded = docs.withColumn("ids", encode("text")).withColumn("back", decode("ids")).withColumn("both", recode("text"))
    for x in coded.collect():
        assert x.ids == x.both.ids == library.encode_ordinary(x.text or "")
        assert bytes(x.back) == bytes(x.both.decoded) == (x.text or "").encode()


def test_packing_holds_every_token_once_with_little_padding(spark):
    from tokenizers import Tokenizer

    texts = odd_texts() + ["many words here " * n for n in range(0, 600, 7)]
    texts += ["one<|endoftext|>two <|endoftext|>", " " * 300_000 + "x", "ab" * 200_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = packing.pack_documents(docs.repartition(2), tokenizer_file("byte_bpe_50k.tiktoken"), capacity=256).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for x in got:
        pieces[x.doc_id].append(x)
        sequences[x.sequence_id].append(x)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda x: x.start)
        ids = np.concatenate([np.frombuffer(x.ids, "<u4") for x in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x.start for x in own] == np.cumsum([0, *[x.length for x in own]])[:-1].tolist()
        assert {x.doc_tokens for x in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda x: x.offset)
        assert [x.offset for x in own] == np.cumsum([0, *[x.length for x in own]])[:-1].tolist()
        assert sum(x.length for x in own) <= 256
    assert len(sequences) <= sum(x.length for x in got) / 256 + 2


def test_level_packer_prefers_what_lowers_the_sum_of_squares():
    packer = packing.LevelPacker(10)
    assert packer.add("a", 6) is None and packer.add("b", 6) is None
    assert packer.add("c", 4) == ["b", "c"]
    assert packer.add("d", 3) is None and list(packer.rest())


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-20, 20, 8).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(40)] + [(900, [1, 2]), (901, [3, 4]), (902, [])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    got = defaultdict(list)
    for x in vector_search.top_inner_products(vectors, vectors.where("id % 20 = 0"), 5, 4).collect():
        got[x.query_id].append((x.rank, x.score, x.id))
    by_id = dict(rows)
    for q in [i for i in by_id if i % 20 == 0]:
        scores = sorted((-int(np.dot(v, by_id[q])), i) for i, v in rows if i != q and len(v) == len(by_id[q]))[:5]
        assert sorted(got[q]) == [(n + 1, -s, i) for n, (s, i) in enumerate(scores)]


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow", "shop.test/old/": "block"}


def test_addresses_are_split_and_ruled(spark):
    cases = {  # address: host, path, rule
        "http://WWW.Example.NET/en/1?x=/": ("www.example.net", "/en/1", "example.net/en/"),
        "https://a.net/fr#t": ("a.net", "/fr", "net/"), "http://planet/x": ("planet", "/x", None),
        "http://b.org?q=http://c.net/": ("b.org", "", None), "no address": ("", "", None), "": ("", "", None),
        None: ("", "", None), "http://x.org/fr/É": ("x.org", "/fr/É", "org/fr/")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {x.page_id: x for x in url_filter.judge_urls(pages, RULES).collect()}
    for i, want in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == want
        assert got[i].verdict == RULES.get(want[2], "allow")


def test_templates_like_blocked_ones_are_rejected(spark):
    labelled = [("h", f"/ads/{i}", True) for i in range(60)] + [("h", f"/news/{i}", False) for i in range(60)]
    rows = labelled + [("h", "/ads/new-7", None), ("h", "/news/new-7", None), ("other", "/ads/1", None)]
    pages = spark.createDataFrame(rows, "host string, path string, blocked boolean")
    got = {(x.host, x.path): x.blocked_share for x in url_filter.path_templates(pages).where("blocked is null").collect()}
    assert got["h", "/ads/new-7"] >= url_filter.REJECT_SHARE
    assert got["h", "/news/new-7"] < 0.2 and got["other", "/ads/1"] == 0.5


def test_long_paths_are_followed_to_their_end(spark):
    top = "/a/b/c/d/e/f/g"
    rows = [("h", f"{top}/{kind}/{i}", kind == "ads") for kind in ("ads", "news") for i in range(60)]
    rows += [("h", f"{top}/ads/new-7", None), ("h", f"{top}/news/new-7", None), ("h", "/z" * 3000, None)]
    pages = spark.createDataFrame(rows, "host string, path string, blocked boolean")
    found = url_filter.path_templates(pages).collect()
    assert len(found) == len(rows)
    got = {x.path: x.blocked_share for x in found if x.blocked is None}
    assert got[f"{top}/ads/new-7"] >= url_filter.REJECT_SHARE
    assert got[f"{top}/news/new-7"] < 0.2 and got["/z" * 3000] == 0.5


@pytest.mark.parametrize("n", [5, 60])
def test_blocked_pages_do_not_condemn_unlabelled_siblings(spark, n):
    urls = [f"http://a.test{top}/{name}/{i}" for top in ("", "/shop") for name in ("de", "en", "fr") for i in range(n)]
    urls += ["http://a.test/2024/x", "http://a.test/about"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, {"a.test/de/": "block", "a.test/shop/de/": "block"}).collect()
    assert len(got) == len(urls)
    for x in got:
        assert x.verdict == ("block" if "/de/" in x.path else "allow"), x
        assert x.rule or x.blocked_share == 0.5


def test_new_values_are_judged_like_the_many_labelled_ones(spark):
    names = [a + b for a in "abcdef" for b in "uvwxyz"]
    rows = [("h", f"/ads/{name}", True) for name in names] + [("h", "/ads/new", None)]
    pages = spark.createDataFrame(rows, "host string, path string, blocked boolean")
    new, = url_filter.path_templates(pages).where("blocked is null").collect()
    assert new.blocked_share >= url_filter.REJECT_SHARE


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    encode, _, _ = byte_bpe.bpe_codec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert not docs.select(encode("text")).count()
    assert not simhash_dedup.near_duplicates(docs).count()
    assert not sharding.shard_documents(docs).count()
    assert not packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).count()
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert not vector_search.top_inner_products(vectors, vectors).count()
    assert not url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count()
    assert docs.select(F.lit(1)).count() == 0
