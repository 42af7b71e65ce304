"""Remove passages that an earlier document already has, keeping the first copy.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. Three steps keep the suffix sorting to what can repeat:

1. Every window of ``length`` bytes has an anchor, the k-gram in it with the smallest
   hash. Equal windows have equal anchors, so anchors found in one document only
   are dropped. Tasks exchange 32 bits per anchor, not text.
2. Around the anchors left, documents send their windows' text to the anchor's task.
3. There, suffixes are sorted, and for each the nearest ones before and after it in
   that order that come from an earlier document are looked up. If one of them
   agrees in ``length`` bytes, the suffix has an earlier copy.

What many documents share is merged in each task before it is sent, so a passage
in a third of all documents reaches its anchor's task once per sender.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.columns import tasks_for
from depotflow.session import ship_package

LENGTH = 50
#: Bytes of an anchor. Shorter ones are further apart but repeat by chance.
ANCHOR = 24
#: Window starts that are hashed at a time, to stay in the processor's cache; below 2**21.
PART = 1 << 18
#: Bytes whose suffixes are sorted at a time; anchors are sorted apart, so more would only cost memory.
SORTED = 1 << 19
NOISE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position, doubling the hashed length."""
    with np.errstate(over="ignore"):
        whole, done, block, width = None, 0, NOISE[data], 1
        while True:
            if size & width:
                if whole is None:
                    whole, done = block, width
                else:
                    n = len(data) - done - width + 1
                    whole = whole[:n] * np.uint64(pow(FACTOR, width, 1 << 64)) + block[done:done + n]
                    done += width
            if done == size:
                break
            n = len(block) - width
            block = block[:n] * np.uint64(pow(FACTOR, width, 1 << 64)) + block[width:width + n]
            width *= 2
        whole = whole * np.uint64(0xBF58476D1CE4E5B9)
        return (whole ^ (whole >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done, best = 1, values
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return best


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of documents laid end to end: their hashes, and the first and last window start of each.

    ``ends`` are the documents' ends. Windows never cross documents.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    gram = min(ANCHOR, length)
    for at in range(0, len(data) - length + 1, PART):
        part = data[at:at + PART + length - 1]
        hashes = _gram_hashes(part, gram)
        places = np.arange(len(hashes), dtype=np.uint64)
        key = (hashes >> np.uint64(21) << np.uint64(21)) | places
        best = (_sliding_min(key, length - gram + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
        starts = np.arange(at, at + len(best))
        inside = ends[np.searchsorted(ends, starts, "right")] - starts >= length
        starts, best = starts[inside], best[inside]
        if len(starts):
            new = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (starts[1:] != starts[:-1] + 1)]))
            found.append((hashes[best[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1]))
    return tuple(np.concatenate(x) for x in zip(*found))


def earlier_copies(texts: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its windows also start in a text with a smaller owner.

    Builds the suffix array by doubling the sorted length. For each suffix, the
    nearest smaller owner on either side shares the longest earlier factor; it
    counts if it is ``length`` bytes long.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    data[starts + sizes] = 0
    owner = np.repeat(owners, sizes + 1)
    room = np.repeat(starts + sizes, sizes + 1) - np.arange(len(data))
    ranks, done, half, by_half = data, 1, 1, data
    while done < length:
        ahead = np.zeros_like(ranks)
        ahead[:-done] = ranks[done:]
        ahead[room < done] = 0  # the text ends there
        pair = ranks * (int(ranks.max()) + 1) + ahead
        ranks = np.unique(pair, return_inverse=True)[1].astype(np.int64) + 1
        done *= 2
        if done <= length:
            half, by_half = done, ranks
    order = np.argsort(ranks, kind="stable")
    value = owner[order]

    def agrees(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        last = length - half  # two overlapping halves cover the length
        return (by_half[a] == by_half[b]) & (by_half[a + last] == by_half[b + last])

    fits = room >= length
    copied = np.zeros(len(data), bool)
    for turn in (1, -1):
        # previous smaller value: jump over what is known not to be smaller
        own = np.concatenate([[np.iinfo(np.int64).min], value[::turn]])
        smaller = np.arange(-1, len(own) - 1)
        smaller[0] = 0
        open_ = np.arange(1, len(own))
        while len(open_):
            open_ = open_[own[smaller[open_]] >= own[open_]]
            smaller[open_] = smaller[smaller[open_]]
        suffixes = order[::turn]
        found = np.flatnonzero(smaller[1:] > 0)
        here, there = suffixes[found], suffixes[smaller[1:][found] - 1]
        both = fits[here] & fits[there]
        here, there = here[both], there[both]
        copied[here[agrees(here, there)]] = True
    return [copied[s:s + n - length + 1] for s, n in zip(starts, sizes)]


def _documents(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, the texts' bytes end to end, and the ends."""
    texts = [(t or "").encode() for t in batch["text"].to_pylist()]
    return (batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False), np.frombuffer(b"".join(texts), np.uint8),
            np.cumsum([len(t) for t in texts]))


def _rows(fields: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(fields[f.name], f.type) for f in schema], schema=schema)


def _split(keys: np.ndarray, then: np.ndarray | None = None) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """An order that puts equal keys together, sorted by ``then``, the slice of each key, and the keys."""
    order = np.argsort(keys, kind="stable") if then is None else np.lexsort((then, keys))
    values, first = np.unique(keys[order], return_index=True)
    return order, [slice(a, b) for a, b in zip(first, [*first[1:], len(keys)])], values


SENT = pa.schema([("task", pa.int64()), ("grams", pa.binary()), ("owners", pa.binary()), ("known", pa.binary())])
PIECES = pa.schema([("task", pa.int64()), ("grams", pa.binary()), ("owners", pa.binary()),
                    ("starts", pa.binary()), ("sizes", pa.binary()), ("bytes", pa.binary())])
ANSWERS = pa.schema([("task", pa.int64()), ("owners", pa.binary()), ("values", pa.binary())])
FOUND = pa.schema([("doc_id", pa.int64()), ("values", pa.binary())])
#: A removed run of bytes.
SPAN = np.dtype([("low", "<u4"), ("high", "<u4")])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)


def _send_anchors(tasks: int, length: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, data, ends = _documents(batch)
            hashes, first, _ = anchors(data, ends, length)
            owners = ids[np.searchsorted(ends, first, "right")]
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            hashes, owners = hashes[new], owners[new]
            head = np.ones(len(hashes), bool)
            head[1:] = hashes[1:] != hashes[:-1]
            known = ~head  # of an anchor in several documents here, all are known to be shared
            known[:-1] |= ~head[1:]
            # one of them tells the anchor's task; the others go anywhere, as they need no answer
            task = np.where(head, hashes % np.uint64(tasks), owners.astype(np.uint64) % np.uint64(tasks))
            order, slices, values = _split(task, owners)  # runs of equal owners compress well
            grams = (hashes >> np.uint64(32)).astype(np.uint32)[order]
            owners, known = owners[order], known[order]
            yield _rows({"task": values.astype(np.int64), "grams": [grams[s].tobytes() for s in slices],
                         "owners": [owners[s].tobytes() for s in slices],
                         "known": [known[s].tobytes() for s in slices]}, SENT)
    return send


def _gathered(batches: Iterator[pa.RecordBatch], types: dict) -> dict[str, np.ndarray]:
    columns = {name: [] for name in types}
    for batch in batches:
        for name in types:
            own = batch[name].to_pylist()
            columns[name] += map(zstandard.decompress, own) if name == "bytes" else own
    return {name: np.frombuffer(b"".join(columns[name]), kind) for name, kind in types.items()}


def _answers(owners: np.ndarray, values: np.ndarray, tasks: int) -> pa.RecordBatch:
    """What a task found out about documents, in one row for each task that gathers it by document."""
    order, slices, to = _split(owners % tasks, owners)
    return _rows({"task": to, "owners": [owners[order[s]].tobytes() for s in slices],
                  "values": [values[order[s]].tobytes() for s in slices]}, ANSWERS)


def _per_document(kind: np.dtype):
    """One row per document with all that was found out about it; spans that touch become one."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = _gathered(batches, {"owners": np.int64, "values": kind})
        order, slices, ids = _split(got["owners"])
        found = [got["values"][order[s]] for s in slices]
        if kind == SPAN:
            found = [_joined(x) for x in found]
        for at in range(0, len(ids), 10_000):
            yield _rows({"doc_id": ids[at:at + 10_000], "values": [x.tobytes() for x in found[at:at + 10_000]]}, FOUND)
    return gather


def _joined(spans: np.ndarray) -> np.ndarray:
    spans = spans[np.argsort(spans["low"], kind="stable")]
    reach = np.maximum.accumulate(spans["high"])
    first = np.flatnonzero(np.concatenate([[True], spans["low"][1:] > reach[:-1]]))
    out = spans[first]
    out["high"] = reach[np.append(first[1:], len(spans)) - 1]
    return out


def _find_shared(tasks: int):
    """Tell each document which of its anchors other documents have too."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = _gathered(batches, {"grams": np.uint32, "owners": np.int64, "known": bool})
        order = np.argsort(got["grams"], kind="stable")
        grams, owners, known = got["grams"][order], got["owners"][order], got["known"][order]
        same = grams[1:] == grams[:-1]
        shared = known.copy()
        shared[1:] |= same
        shared[:-1] |= same
        yield _answers(owners[shared], grams[shared], tasks)
    return find


def _send_pieces(tasks: int, length: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["values"].is_valid())
            if not batch.num_rows:
                continue
            ids, data, ends = _documents(batch)
            hashes, first, last = anchors(data, ends, length)
            document = np.searchsorted(ends, first, "right")
            own = [np.frombuffer(g, np.uint32) for g in batch["values"].to_pylist()]
            wanted = np.concatenate([g.astype(np.uint64) | np.uint64(i << 32) for i, g in enumerate(own)])
            grams = hashes >> np.uint64(32)
            use = np.flatnonzero(np.isin(grams | (document.astype(np.uint64) << np.uint64(32)), wanted))
            use = use[np.argsort(ids[document[use]], kind="stable")]
            starts = first[use] - np.concatenate([[0], ends])[document[use]]
            sizes, owners, whole = last[use] - first[use] + length, ids[document[use]], data.tobytes()
            task, texts, seen = (hashes[use] % np.uint64(tasks)).astype(np.int64), [], {}
            for i, (a, n, owner) in enumerate(zip(first[use].tolist(), sizes.tolist(), owners.tolist())):
                text = whole[a:a + n]
                if seen.setdefault(text, owner) < owner:  # all of it is a copy: only the span is sent
                    text, task[i] = b"", owner % tasks
                texts.append(text)
            pairs = np.stack([sizes, np.fromiter(map(len, texts), np.int64, len(texts))], 1)
            order, slices, values = _split(task)
            pick = lambda x, kind: [x[order[s]].astype(kind).tobytes() for s in slices]
            yield _rows({"task": values, "grams": pick(grams[use], np.uint32), "owners": pick(owners, np.int64),
                         "starts": pick(starts, np.uint32), "sizes": pick(pairs, np.uint16),
                         "bytes": [zstandard.compress(b"".join(texts[i] for i in order[s]), 1) for s in slices]}, PIECES)
    return send


def _portions(grams: np.ndarray, sizes: np.ndarray) -> Iterator[slice]:
    """Cut sorted ``grams`` into portions of about ``SORTED`` bytes that keep equal ones together."""
    group = np.concatenate([[0], np.flatnonzero(grams[1:] != grams[:-1]) + 1]) if len(grams) else np.zeros(0, int)
    portion = (np.cumsum(sizes)[group] if len(grams) else group) // SORTED
    cuts = group[np.concatenate([[True], portion[1:] != portion[:-1]])] if len(grams) else group
    for a, b in zip(cuts, [*cuts[1:], len(grams)]):
        yield slice(a, b)


def _find_copies(tasks: int, length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = _gathered(batches, {"grams": np.uint32, "owners": np.int64, "starts": np.uint32,
                                  "sizes": np.uint16, "bytes": np.uint8})
        grams, owners, starts = got["grams"], got["owners"], got["starts"].astype(np.int64)
        spans, sent = got["sizes"].reshape(-1, 2).astype(np.int64).T
        whole, begin = got["bytes"].tobytes(), np.cumsum(sent) - sent
        copied = sent == 0
        # equal pieces: all but those of the first document are copies as a whole
        first: dict[tuple, int] = {}
        for i in np.lexsort((owners, copied)).tolist():
            if copied[i]:
                break
            key = (int(grams[i]), whole[begin[i]:begin[i] + sent[i]])
            copied[i] = owners[first.setdefault(key, i)] < owners[i]
        out = [(owners[copied], starts[copied], starts[copied] + spans[copied])]
        # different pieces with one anchor can still share windows
        kept = np.flatnonzero(~copied)
        kept = kept[np.argsort(grams[kept], kind="stable")]
        _, inverse, count = np.unique(grams[kept], return_inverse=True, return_counts=True)
        kept = kept[count[inverse] > 1]
        for part in _portions(grams[kept], sent[kept]):
            rows = kept[part]
            texts = [whole[begin[i]:begin[i] + sent[i]] for i in rows]
            for i, hit in zip(rows, earlier_copies(texts, owners[rows], length)):
                at = np.flatnonzero(hit)
                if len(at):
                    out.append((np.full(len(at), owners[i]), starts[i] + at, starts[i] + at + length))
        owners, low, high = (np.concatenate(x) for x in zip(*out))
        spans = np.zeros(len(low), SPAN)
        spans["low"], spans["high"] = low, high
        yield _answers(owners, spans, tasks)
    return find


CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", pa.list_(pa.int64())),
                 ("ends", pa.list_(pa.int64())), ("kept", pa.binary())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {name: [] for name in CUT.names}
        for key, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "values"))):
            data = np.frombuffer((text or "").encode(), np.uint8)
            spans = np.frombuffer(spans or b"", SPAN)
            low, high = (np.minimum(spans[c], len(data)).astype(np.int64) for c in ("low", "high"))
            change = np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)
            gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
            edges = np.flatnonzero(gone[1:] != gone[:-1])
            for name, value in zip(CUT.names, (key, len(data), edges[::2], edges[1::2], data[~gone[1:-1]].tobytes())):
                rows[name].append(value)
        yield _rows(rows, CUT)


def remove_earlier_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """Cut out of each text what a document with a smaller id has too.

    Returns ``doc_id``, ``n_bytes``, ``starts`` and ``ends`` (byte offsets of the removed
    runs, in order and apart) and ``kept`` (the bytes left; a run may end inside a
    character). A null text counts as empty. Ids must be whole numbers; repeated
    rows are one document, and rows without an id stay whole. Different texts under
    one id each lose what any of them should lose.
    """
    ship_package(docs.sparkSession)
    tasks = tasks_for(docs)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    by_task = lambda df, run, schema: df.repartition(tasks, "task").mapInArrow(run, _ddl(schema))
    sent = texts.where("doc_id is not null").mapInArrow(_send_anchors(tasks, length), _ddl(SENT))
    shared = by_task(by_task(sent, _find_shared(tasks), ANSWERS), _per_document(np.dtype(np.uint32)), FOUND)
    # a left join like the last one, so that Spark shuffles the texts once for both
    pieces = texts.join(shared, "doc_id", "left").mapInArrow(_send_pieces(tasks, length), _ddl(PIECES))
    spans = by_task(by_task(pieces, _find_copies(tasks, length), ANSWERS), _per_document(SPAN), FOUND)
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
