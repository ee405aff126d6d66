"""Find credentials in text, linking the parts of those that are split over several places.

Clear secrets (assignments to secret names, access keys, long hex strings) are reported on their own.
Other parts prove nothing alone: a login name, a bare token, a server address. They are reported only where
complementary parts lie in the same section or close together, whatever the document's length. Parts are matched by
window frames over the positions of each document's parts, so hundreds of parts never form pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import packed, table

SCOPE = 200  # characters between complementary parts of different sections
# Sections start at headings, at names in brackets, and after two empty lines.
SECTION = r"(?m)^(?:#{1,6} |\[[^\]\n]+\]\s*$)|\n[ \t\r]*\n[ \t\r]*\n"

_QUOTED = r"""["']?\x20*[:=]\x20*["']?"""
# Clear secrets: kind, pattern, group whose length counts, least length.
BASE = [
    ("assign", rf"(?i:password|passwd|secret|token|api_?key){_QUOTED}([A-Za-z0-9+/_.=-]+)", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Bare keys have at least 20 characters: letters and digits, or also separators if there are capitals, small letters and
# digits and the token is not just words and numbers, as paths and titles are.
_C = "[A-Za-z0-9+/_-]"
_KEY = (rf"(?<!{_C})(?:(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{{20,}}+(?!{_C})|"
        rf"(?={_C}{{20}})(?![+/_-]*+(?:(?:[A-Za-z][a-z]*+|[A-Z]++|[0-9]++)(?:[+/_-]++|(?!{_C})))++(?!{_C}))"
        rf"(?={_C}*?[0-9])(?={_C}*?[A-Z])(?={_C}*?[a-z]){_C}++)={{0,2}}")
# Weak parts of a credential: kind, pattern, group, least length.
PARTS = [
    ("identifier", rf"(?i:\b(?:user(?:name)?|login|account|client_?id)){_QUOTED}([A-Za-z0-9@+_.-]+)", 1, 3),
    ("key", _KEY, 0, 20),
    ("endpoint", rf"(?i:\b(?:host|server|endpoint)){_QUOTED}([A-Za-z0-9_./:-]+)|(?i:https?|jdbc:\w+|postgres|mysql|redis)://[^\s\"'<>]+", 0, 6),
]
KINDS = [kind for kind, *_ in BASE + PARTS]
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def find_spans(text: Column, kind: int, pattern: str | Column, group: int, least: int) -> Column:
    """Spans of all matches, in code points, from the pieces between them."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = found if group == 0 else F.regexp_extract_all(text, pattern, F.lit(group))
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS {_SPANS})").alias("spans"))

    def add(acc, m):
        begin = acc["at"] + F.length(m["before"])
        end = begin + F.length(m["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(F.length(m["counted"]) >= least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.filter(matches, lambda m: m["match"].isNotNull())
    return F.when(F.rlike(text, pattern), F.aggregate(pairs, start, add, lambda acc: acc["spans"])).otherwise(
        F.expr(f"CAST(array() AS {_SPANS})"))


def _all_spans(text: Column, patterns: list, first_kind: int) -> Column:
    return F.sort_array(F.concat(*[find_spans(text, first_kind + i, p, g, least)
                                   for i, (_, p, g, least) in enumerate(patterns)]))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts with their complement in their section or ``scope``, from ``parts`` (key, other, start, kind, end).

    Parts of kind -1 are the starts of sections.

    A secret completes an identifier or an endpoint; a weak key needs an identifier or an access key; an
    endpoint needs both an identifier and a secret. ``key`` and ``other`` together name a document.
    """
    document = Window.partitionBy("key", "other").orderBy("start")
    near, section = document.rangeBetween(-scope, scope), Window.partitionBy("key", "other", "section")
    placed = parts.withColumn("section", F.sum((F.col("kind") < 0).cast("int")).over(document.rangeBetween(Window.unboundedPreceding, 0)))

    def kind(*names):
        found = F.col("kind").isin([KINDS.index(n) for n in names])
        return F.max(found).over(near) | F.max(found).over(section)

    seen = placed.select("*", kind("identifier", "access").alias("who"), kind("assign", "hex", "key").alias("secret"))
    weak = KINDS.index("identifier")
    complete = (F.when(F.col("kind") == weak, F.col("secret")).when(F.col("kind") == weak + 1, F.col("who"))
                .when(F.col("kind") == weak + 2, F.col("who") & F.col("secret")).otherwise(False))
    return seen.filter(complete).select("key", "other", F.struct("start", "kind", "end").alias("span"))


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``row`` (the whole input row), ``base`` spans and all ``spans`` (start, kind, end) of every document.

    ``kind`` indexes ``KINDS``. NULL and empty texts have no spans; every repeated row gets the spans of its
    text. Only documents with weak parts of at least two sorts enter the interval join.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select(packed(docs), F.xxhash64("doc_id", text).alias("key"), F.xxhash64(text, F.lit(1)).alias("other"),
                         _all_spans(text, BASE, 0).alias("base"), _all_spans(text, PARTS, len(BASE)).alias("weak")))
    # The value of a clear secret or of a login name is no key besides.
    login, key = KINDS.index("identifier"), KINDS.index("key")
    whole = F.concat("base", F.filter("weak", lambda s: s["kind"] == login))
    own = F.filter("weak", lambda s: (s["kind"] != key) | ~F.exists(whole, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    sections = find_spans(F.coalesce("row.text", F.lit("")), -1, SECTION, 0, 0)
    mixed = F.size(F.array_distinct(F.transform(F.concat("base", "weak"), lambda s: s["kind"]))) > 1
    parts = (found.filter((F.size("weak") > 0) & mixed)
             .select("key", "other", F.explode(F.concat("base", own, sections)).alias("s"))
             .select("key", "other", "s.*").distinct())
    linked = (linked_parts(parts, scope).groupBy("key", "other").agg(F.collect_list("span").alias("linked"))
              .withColumnsRenamed({"key": "linked_key", "other": "linked_other"}))
    joined = found.join(linked, (F.col("key") == F.col("linked_key")) & (F.col("other") == F.col("linked_other")), "left")
    extra = F.coalesce("linked", F.expr(f"CAST(array() AS {_SPANS})"))
    return joined.select("row", "base", F.sort_array(F.concat("base", extra)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans merge into the first."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def cut(acc, s):
        new = s["start"] + 1 >= acc["at"]
        out = F.concat(acc["out"], F.substring(text, acc["at"], s["start"] + 1 - acc["at"]), F.get(names, s["kind"]))
        return F.struct(F.greatest(acc["at"], s["end"] + 1).alias("at"), F.when(new, out).otherwise(acc["out"]).alias("out"))

    whole = F.aggregate(spans, start, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"], F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their secrets replaced; other texts stay as they are. ``n_chars`` follows the text."""
    clean = scan(docs).withColumn("clean", redact(F.col("row.text"), F.col("spans")))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def scan_documents(spark, folder: str) -> DataFrame:
    """Secrets in every document: counts per clear kind, a digest of their spans, and all spans."""
    found = scan(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select("row.doc_id", *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(BASE)],
                        F.sha2(F.encode(spans_text(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
