"""Find credentials in texts, and tell live ones from examples that everybody copies.

Three kinds of span are found by their form alone: assignments to names such as
``password``, access keys, and long hexadecimal strings. Other long mixed strings are
candidates only. Every candidate's value is counted over the corpus: in how many
repositories, and at how many owners. A value that many owners have is a copied
example; one that stays with few owners looks like a credential in use, and its span
is reported as well.

Everything runs as column expressions, aggregates and joins. What is shuffled are
hashes of candidates, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.columns import attach_facts, let, stage

#: Kind to pattern, in the order of their spans where two start together. Matches never overlap within a kind.
BASE_KINDS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
#: An assigned value of fewer characters is no credential.
MIN_ASSIGNED = 6
#: Long strings that may be credentials, depending on who has them.
OTHER = "value"
OTHER_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
MIN_DIFFERENT = 10
#: A value at more owners than this is a widely copied example.
MAX_OWNERS = 4

KINDS = [*BASE_KINDS, OTHER]
SPAN = "struct<start:int,kind_order:int,end:int,kind:string,value:bigint>"


def matches_of(text: Column, pattern: str) -> Column:
    """All matches with their places: ``start`` and ``end`` (exclusive) in code points, and ``match``.

    Places are summed from the lengths of the matches and of the parts between them.
    """
    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("all"))

        def add(done: Column, i: Column) -> Column:
            match = F.get(found, i)
            begin = done["at"] + F.length(F.get(gaps, i))
            return let(F.struct(begin.alias("start"), (begin + F.length(match)).alias("end"), match.alias("match")),
                       lambda span: F.struct(span["end"].alias("at"), F.array_append(done["all"], span).alias("all")))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda done: done["all"])

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind, each with a hash of the value that it holds."""
    value = lambda m: m["match"]
    if kind == "assign":
        value = lambda m: F.regexp_extract(m["match"], BASE_KINDS["assign"], 1)
        found = F.filter(matches_of(text, BASE_KINDS[kind]), lambda m: F.length(value(m)) >= MIN_ASSIGNED)
    elif kind in BASE_KINDS:
        found = matches_of(text, BASE_KINDS[kind])
    else:
        mixed = lambda m: (value(m).rlike("[0-9]") & value(m).rlike("[A-Za-z]")
                           & (F.size(F.array_distinct(F.split(value(m), ""))) >= MIN_DIFFERENT))
        found = F.filter(matches_of(text, OTHER_PATTERN), mixed)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), m["end"].alias("end"),
        F.lit(kind).alias("kind"), F.xxhash64(value(m)).alias("value"))).cast(f"array<{SPAN}>")


def spread_of_values(uses: DataFrame) -> DataFrame:
    """Per ``value``: in how many repositories and at how many owners it is, and its ``uses``.

    Counts are summed step by step, so that a value found everywhere fills no task.
    """
    per_repository = uses.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("uses"))
    per_owner = per_repository.groupBy("value", "owner").agg(
        F.count(F.lit(1)).alias("repositories"), F.sum("uses").alias("uses"))
    return per_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"),
                                          F.sum("uses").alias("uses"))


def _apart_from_base_spans() -> Column:
    """Whether a span touches none of its document's spans of the base kinds."""
    is_base = F.col("kind") != OTHER
    earlier = Window.partitionBy("row").orderBy("start", "kind_order").rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind_order"))
             .rowsBetween(Window.unboundedPreceding, -1))
    last_end = F.max(F.when(is_base, F.col("end"))).over(earlier)
    next_start = F.min(F.when(is_base, F.col("start"))).over(later)
    return (F.coalesce(last_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))


def find_secrets(docs: DataFrame, carry: list[str] | None = None, text: str = "text", owner: str = "source",
                 repository: str | None = None, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Credentials of every document.

    Returns ``document`` (a struct of the ``carry`` columns, by default all) and
    ``spans``, sorted by ``start`` and then by kind: ``start`` and ``end`` (exclusive) in
    code points, ``kind``, ``owners`` and ``repositories`` that have the value, and
    ``is_live``, false for what more than ``max_owners`` owners have. Spans of the kinds
    in ``BASE_KINDS`` are always listed; a ``value`` span only if it is live and touches
    no other span. A span covers the whole match, name and quotes included.

    A null or empty text has no spans. Rows without an owner share one. Without a
    ``repository`` column an owner has one repository. Repeated rows are searched one by
    one. Input columns stay inside the struct, so their names cannot clash.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in (carry or docs.columns)])
    name = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) if c else F.lit("")
    read = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    spans = F.concat(*[_spans(read, kind) for kind in KINDS])
    found = stage(docs.select(carried.alias("document"), name(owner).alias("owner"), name(repository).alias("repository"),
                              spans.alias("spans"), F.monotonically_increasing_id().alias("row")), "secret-spans")

    uses = found.select("row", "owner", "repository", F.inline("spans"))
    spread = stage(spread_of_values(uses), "secret-values")
    judged = attach_facts(uses.select("row", "start", "kind_order", "end", "kind", "value"), spread, "value", "uses")
    judged = judged.withColumn("is_live", F.col("owners") <= max_owners)
    judged = judged.withColumn("is_apart", _apart_from_base_spans())
    listed = judged.where((F.col("kind") != OTHER) | (F.col("is_live") & F.col("is_apart")))
    kept = listed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind_order", "end", "kind", "owners", "repositories", "is_live"))).alias("spans"))
    empty = F.array().cast(kept.schema["spans"].dataType)
    return (found.select("row", "document").join(kept, "row", "left")
            .select("document", F.coalesce("spans", empty).alias("spans")))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
