"""Operators that judge, clean or cut documents, against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from depotflow.llm import line_dedup, pii, quality_rules, suffix_dedup

DOCS = "doc_id long, text string, source string"
#: Columns whose names the operators use inside.
CLASHING = ["document", "host", "common", "kept", "n_words", "fingerprint", "size"]


def documents(spark, rows):
    """Rows of (id, text, source), with extra columns of clashing names."""
    df = spark.createDataFrame(rows, DOCS).repartition(3)
    return df.withColumns({c: F.lit(c) for c in CLASHING})


def odd_texts():
    r = random.Random(5)
    words = ["the", "of", "Été", "a#", "日本", "$", "x"]
    lines = [" ".join(r.choice(words) for _ in range(r.randrange(9))) for _ in range(12)]
    texts = ["\n".join(r.choice(lines) + r.choice(["", " ", "\t"]) for _ in range(r.randrange(1, 25))) for _ in range(60)]
    return [*texts, None, "", " \n ", "same", "same", "word " * 30_000, "x" * 100_000, "a b a b a b a b " * 20]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 9 == 0 else f"s{i % 4}") for i, t in enumerate(odd_texts())]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_a_plain_count(spark, rows):
    got = quality_rules.judge_documents(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        n, chars, symbols, lines, repeats = want = measured(r.document.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.document.doc_id
        assert r.base_failed == (n < 50 or 100 * repeats > 50 * n)
        assert not (r.kept and r.base_failed)


def test_a_host_whose_documents_nearly_all_fail_loses_the_rest(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, "short", "bad") for i in range(400)] + [(1000, good, "bad"), (1001, good, None)]
    rows += [(2000 + i, good if i % 4 else "short", f"h{i % 10}") for i in range(200)]
    kept = {r.doc_id for r in quality_rules.keep_good_documents(documents(spark, rows)).collect()}
    assert kept == {1001} | {2000 + i for i in range(200) if i % 4}


def test_one_failure_does_not_condemn_a_small_host(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good, f"h{i % 20}") for i in range(400)] + [(1000, "short", "new")]
    judged = quality_rules.judge_documents(documents(spark, rows))
    hosts = judged.select("host", *[F.lit(False).alias(r) for r in quality_rules.rules() if r != "too_short"],
                          F.col("base_failed").alias("too_short"))
    verdicts = {r.host: r.host_kept for r in quality_rules.host_verdicts(hosts).collect()}
    assert verdicts["new"] and len(verdicts) == 21


def test_common_lines_go_everywhere(spark, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    found = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(i)
    common = {k for k, ids in found.items() if k and len(ids) >= 10}
    assert common
    for wave_bytes in (line_dedup.WAVE_BYTES, 1):
        got = line_dedup.drop_common_lines(documents(spark, rows), wave_bytes=wave_bytes).collect()
        assert len(got) == len(rows)
        for r in got:
            lines = (r.document.text or "").split("\n")
            kept = [x for x in lines if key(x) not in common]
            assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_many_shards_and_waves_drop_the_same_lines(spark, monkeypatch):
    lines = [f"line {i}" for i in range(40)]
    rows = [(i, "\n".join([*lines, f"own {i}"]), "s") for i in range(10)]
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 7)
    got = line_dedup.drop_common_lines(documents(spark, rows), wave_bytes=200).collect()
    assert {r.kept_text for r in got} == {f"own {i}" for i in range(10)}


def removed(rows, length):
    first, out = {}, {}
    for i, text, _ in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            s = data[k:k + length]
            first[s] = min(first.get(s, i), i)
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        out[i] = (len(data), bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", bytes(gone))))
    return out


@pytest.mark.parametrize("length", [50, 27, 12])
def test_passages_of_earlier_documents_are_removed_exactly(spark, length):
    r = random.Random(length)
    words = ["the", "of ", "é", "日本", " x", "q"]
    base = ["".join(r.choice(words) for _ in range(200)) for _ in range(4)]
    rows = []
    for i in r.sample(range(900), 150):
        parts = []
        for _ in range(r.randrange(5)):
            b, at = r.choice(base), r.randrange(300)
            parts += [b[at:at + r.randrange(150)], "".join(r.choice(words) for _ in range(r.randrange(30)))]
        rows.append((i, "".join(parts), "s"))
    rows += [(-3, base[0], "s"), (1000, None, "s"), (1001, "", "s"), (1002, "a" * 3000, "s"), (1003, "a" * 2000, "s")]
    want = removed(rows, length)
    got = suffix_dedup.remove_earlier_passages(documents(spark, rows), length=length).collect()
    assert {x.doc_id: (x.n_bytes, bytes(x.kept), len(x.starts)) for x in got} == want


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # made-up personal data
    rows = [(0, "card 4111111111111111, again 4111-1111-1111-1111.", "s"), (1, "4111111111111111", "s"),
            (2, "call +1 (319) 555-5132", "s"), (3, "born 1999-12-31 or 31.12.1999", "s"), (4, "ip 10.0.0.255", "s"),
            (5, "mail jo.doe9@example.com", "s"), (6, "not a card 4111111111111112, nor a date 2023-02-30", "s"),
            (7, None, "s"), (8, "", "s"), (9, "A" * 200_000, "s"), (10, "ssn 123-45-6789", "s")]
    got = {r.document.doc_id: (r.safe_text, r.n_replaced) for r in
           pii.pseudonymise(documents(spark, rows), key="k").collect()}
    first, second = re.findall(r"\d[\d-]+\d", got[0][0])
    assert first == second.replace("-", "") == got[1][0] != "4111111111111111" and luhn(first)
    assert re.fullmatch(r"call \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", got[2][0]) and "555-5132" not in got[2][0]
    iso, dotted = re.fullmatch(r"born (\S+) or (\S+)", got[3][0]).groups()
    assert iso != "1999-12-31" and iso.split("-") == dotted.split(".")[::-1]
    assert re.fullmatch(r"ip \d+\.\d+\.\d+\.\d+", got[4][0]) and max(map(int, got[4][0][3:].split("."))) < 256
    assert re.fullmatch(r"mail [a-z]{2}\.[a-z]{3}\d@example\.com", got[5][0]) and "jo.doe9" not in got[5][0]
    for i in (6, 7, 8, 9):
        assert got[i] == (rows[i][1], 0)
    assert re.fullmatch(r"ssn \d{3}-\d\d-\d{4}", got[10][0]) and got[10][1] == 1


def test_card_numbers_are_found_beside_other_numbers(spark):
    # made-up personal data
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = [f"{card} 123", f"{card} 12/27", f"2 {card}", f"{spaced} 123", f"2027 {spaced}", f"1234 5678 {spaced} 12/27",
             f"{card} {card}", f"12 {card} 1999-12-31", f"{card} 31.12.1999", f"{card} 123-45-6789", f"{card} 10.0.0.255"]
    same = ["1990 1991 1992 1993 1994 1995", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "7 " * 30_000 + "x"]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate([card, *texts, *same])])
    got = {r.document.doc_id: r.safe_text for r in pii.pseudonymise(docs, key="k").collect()}
    new = got[0]
    assert new != card and luhn(new)
    for i, text in enumerate(texts, 1):
        assert "1111" not in got[i] and re.sub(r"\d+", "0", got[i]) == re.sub(r"\d+", "0", text), got[i]
        assert new in got[i].replace(" ", "")
    for i in (8, 9, 10, 11):
        assert got[i].split()[-1] != texts[i - 1].split()[-1]
    assert got[1] == f"{new} 123" and got[2] == f"{new} 12/27" and got[3] == f"2 {new}"
    assert [got[len(texts) + 1 + i] for i in range(len(same))] == same


def test_secrets_and_numbers_in_other_forms_are_replaced(spark):
    # made-up personal data and secrets
    key = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"
    texts = [f'TOKEN = "{key}"', key.lower(), key[:20] + key[20:].lower(), key.lower() * 3, "password=" + "aB3" * 50,
             "call (319) 555-5132", "call +1 (319) 555-5132", "319-555-5132", "(017) 555-7713", "Tel. 030 1234567",
             "0171/1234567", "01 23 45 67 89", "at 1999-12-31T00:00", "born 1999-12-31", "4111111111111111 319-555-5132"]
    same = ["01 02 2003", "1999-12-31-7", "a 555-5132 b", "A" * 500 + " 1", "0 100 200 300", "12.5 319 5551"]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate([*texts, *same])])
    got = [r.safe_text for r in sorted(pii.pseudonymise(docs, key="k").collect(), key=lambda r: r.document.doc_id)]
    form = lambda text: re.sub(r"\d", "0", text)
    for text, new in zip(texts, got):
        assert new != text and len(new) == len(text), new
    assert got[0][9:-1] == got[1].upper() and re.fullmatch('TOKEN = "[0-9A-F]{40}"', got[0])
    assert re.fullmatch("[0-9a-f]{120}", got[3]) and got[3][64:] != texts[3][64:]
    assert "aB3aB3" not in got[4] and got[4].startswith("password=")
    assert got[5][5:] == got[6][8:] and got[7] == got[5][6:9] + "-" + got[5][11:]
    for i in (5, 7, 8, 9, 10, 11, 12, 14):
        assert form(got[i]) == form(texts[i])
    assert got[12] == got[13].replace("born", "at") + "T00:00"
    assert got[14].endswith(" " + got[7]) and "1111" not in got[14]
    assert got[len(texts):] == same


def test_accounts_addresses_and_named_secrets_are_replaced_and_plain_numbers_stay(spark):
    # made-up personal data and secrets
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19 EUR", "BE68 5390 0754 7034 EUR"]
    texts = ["password: hunter2secret", "api_key=Zk81bQwx", "'token': 'a9 b'", "born 1/5/1999", "ssn 123 45 6789", "SSN: 123-45-6789",
             "at 2001:db8::ff00:42:8329 now", "fe80::1", "jörg@example.com", "ёж@example.com"]
    same = ["scores 300 200 1000", "version 1.2.3.4", "123 45 6789", "12:30:45", "x[1::2]", "a secret: everybody knows",
            "DE00370400440532013000", "300 400 5000\n301 401 5001\n999 123 4567", "1 2 3.5 -7 1e9 0.25", "token=short"]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate([*accounts, *texts, *same])])
    got = [r.safe_text for r in sorted(pii.pseudonymise(docs, "k").collect(), key=lambda r: r.document.doc_id)]
    valid = lambda iban: int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    for text, new in zip(accounts, got):
        number = new.removesuffix(" EUR").replace(" ", "")
        assert valid(number) and number[:2] == text[:2] and number[4:12] not in text.replace(" ", "") and len(new) == len(text)
    assert got[1].replace(" ", "") == got[0]
    texts_got = dict(zip(texts, got[len(accounts):]))
    assert got[len(accounts) + len(texts):] == same
    for text, new in texts_got.items():
        assert new != text or text == "'token': 'a9 b'", text
    assert texts_got["password: hunter2secret"].startswith("password: ") and "hunter" not in texts_got["password: hunter2secret"]
    assert texts_got["ssn 123 45 6789"][4:].replace(" ", "-") == texts_got["SSN: 123-45-6789"][5:]
    assert "ö" not in texts_got["jörg@example.com"] and texts_got["jörg@example.com"].endswith("@example.com")
    assert re.fullmatch(r"born \d{1,2}/\d{1,2}/\d{4}", texts_got["born 1/5/1999"])


def test_the_number_permutation_has_no_collisions(spark):
    values = spark.range(27 * 50)
    moved = values.select(pii.permute_number(F.col("id"), F.lit(27), F.lit(50), "k", "t").alias("x"))
    found = sorted(r.x for r in moved.collect())
    assert found == list(range(27 * 50))


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    assert not quality_rules.keep_good_documents(none).count()
    assert not line_dedup.without_common_lines(none).count()
    assert not pii.without_personal_data(none, "k").count()
    assert not suffix_dedup.remove_earlier_passages(none).count()


def test_stages_return_the_columns_they_got(spark, rows):
    docs = documents(spark, rows)
    for step in (quality_rules.keep_good_documents, line_dedup.without_common_lines,
                 lambda docs: pii.without_personal_data(docs, "k")):
        assert step(docs).columns == docs.columns
    cleaned = {r.doc_id: r.text for r in line_dedup.without_common_lines(docs).collect()}
    null = next(i for i, t, _ in rows if t is None)
    assert cleaned[null] is None and hashlib.sha256(b"").hexdigest()
