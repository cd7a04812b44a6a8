"""Secrets in texts, by patterns and by parts that belong together.

Some patterns speak for themselves: an assignment to a name like ``password``, an access key, a long hexadecimal
number. Others are weak: many texts hold an address, an account name or a long string of letters and digits. A weak
candidate is reported only where the parts that complete it stand nearby: each part covers the text around it, and
a join of these intervals finds the candidates whose complements reach them.

Only a text's matches leave its row. Everything runs as built-in expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefind.llm.storage import read_table, stored


class Kind(NamedTuple):
    """A pattern, what it can be part of, and what a match must be.

    ``hints`` are strings of which every match holds one: texts without them need no search. ``least`` is the
    number of characters that the pattern's group ``group`` must have. A kind with ``needs`` is weak: it counts only near one
    part of each of these.
    """

    name: str
    part: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

KINDS = (
    Kind("assign", "secret", f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)", (":", "="), 2, 12),
    Kind("access", "identifier", "AKIA[A-Z0-9]+", ("AKIA",), 0, 18),
    # As long as matches are whole runs, a least length in the pattern drops the same ones as a test of each.
    Kind("hex", "secret", "[0-9a-f]{16,}"),
    Kind("login", "identifier", rf"(?i)\b(user(?:_?name)?|login|account|client_?id){_ASSIGNED}([\w.@+-]+)", (":", "="), 2, 3, ("secret",)),
    Kind("key", "secret", r"(?<![\w+/=-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}+=*", (), 0, 32, ("identifier",)),
    Kind("endpoint", "endpoint", r"""\b[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""", ("://",), 0, 1, ("identifier", "secret")),
)

#: Code points before and after a part in which it completes others.
REACH = 400


def _matches(text: F.Column, kind: Kind) -> F.Column:
    """Each match with the number of characters before it since the last one; null if there is none."""
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.transform(found, lambda match, i: F.struct(F.get(gaps, i).alias("gap"), match.alias("match")))
    possible = F.regexp_like(text, F.lit(kind.pattern))
    for i, hint in enumerate(kind.hints):
        hinted = F.contains(text, F.lit(hint)) if i == 0 else hinted | F.contains(text, F.lit(hint))
    return F.when(hinted & possible if kind.hints else possible, pairs)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", reach: int = REACH) -> DataFrame:
    """Spans of secrets in each text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``start, rank, end, kind`` in the order of
    ``start`` and of :data:`KINDS`. Positions are code points, and ``end`` is the first one behind a match. Matches of one kind
    are the leftmost ones that do not overlap. Weak matches that overlap others are left out.

    Null and empty texts have no spans. Repeated rows, and rows without identifier, are searched each by itself. Texts of any
    length are searched whole. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    scanned = stored(
        docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", *[_matches(F.col("text"), k).alias(k.name) for k in KINDS]
        ),
        "secret-matches",
    )
    parts = _parts(scanned)
    near = _supported(parts, reach)
    spans = near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _parts(scanned: DataFrame) -> DataFrame:
    """One row for each match that is long enough: ``row, rank, kind, part, start, end``."""
    parts = None
    for rank, kind in enumerate(KINDS):
        # Positions are running sums over the matches of one text, so long texts take no more than a sort.
        so_far = Window.partitionBy("row").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        size = F.length("match")
        found = (
            scanned.filter(F.col(kind.name).isNotNull())
            .select("row", F.posexplode(kind.name).alias("i", "m"))
            .select("row", "i", "m.gap", "m.match")
            .withColumn("end", F.sum(F.col("gap") + size).over(so_far))
        )
        value = F.regexp_extract("match", kind.pattern, kind.group) if kind.group else F.col("match")
        found = found.filter(F.length(value) >= kind.least).select(
            "row",
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            F.lit(kind.part).alias("part"),
            F.array(*map(F.lit, kind.needs)).cast("array<string>").alias("needs"),
            (F.col("end") - size).alias("start"),
            "end",
        )
        parts = found if parts is None else parts.unionByName(found)
    return parts


def _supported(parts: DataFrame, reach: int) -> DataFrame:
    """Strong parts, and weak ones that overlap no strong part and that all parts they need reach.

    Of the intervals of one sort, a candidate meets some if it meets the last to end before it or the first to begin after
    it. One sweep over a text's parts in each direction finds these, so no pairs of parts arise.
    """
    weak = F.size("needs") > 0
    ahead = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    back = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def meets(which: F.Column, margin: int) -> F.Column:
        before = F.max(F.when(which, F.col("end"))).over(ahead) + margin > F.col("start")
        after = F.min(F.when(which, F.col("start"))).over(back) - margin < F.col("end")
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    needed = sorted({part for kind in KINDS for part in kind.needs})
    complete = [~F.array_contains("needs", part) | F.col(f"by_{part}") for part in needed]
    met = parts.select("*", meets(~weak, 0).alias("covered"), *[meets(F.col("part") == p, reach).alias(f"by_{p}") for p in needed])
    kept = ~F.col("covered")
    for condition in complete:
        kept &= condition
    return met.filter(~weak | kept)


def span_list(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many matches of each pattern that speaks for itself, and all spans."""
    strong = [kind.name for kind in KINDS if not kind.needs]
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of(*names: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    base, counts = of(*strong), [F.size(of(name)).cast("long").alias(f"n_{name}") for name in strong]
    return found.select("doc_id", *counts, F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
