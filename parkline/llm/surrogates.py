"""Replace personal data by made-up values of the same kind.

Every entity gets a surrogate derived from a secret key, so all mentions of one entity read alike across the corpus,
whatever their punctuation or case. Surrogates keep the format, and names keep gender and script. Surrogates of different
entities are checked against each other and against all real values; colliding ones are drawn again.

People are known by a title before their name. Each word of a name has its own surrogate, so "Mr. John Smith", "Mr. Smith"
and a later "John Smith", "Smith" or "John" in the same document stay one person.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .secret_scan import find_spans
from .text import packed, table

# Phone numbers: with an area code in brackets; with + or 00 and a country code; 3-3-4 digits with one kind of separator;
# after a leading 0, an area code and the rest, or five pairs. Amounts such as +1.234.567 and dates are left out.
PHONE = "|".join([
    r"(?<![\w+])(?:(?:\+|00)\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<![\w+])(?:\+|00)[1-9]\d{0,2}[ .-]?\(0\)[ .-]?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    r"(?<![\w+])(?!\+\d{1,3}(?:\.\d{3})+(?![\d.]))\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\w+])\+\d{1,3}[ .-]\d(?:[ .-]\d{2,4}){2,4}(?!\d)",
    r"(?<![\w+.,-])00[1-9]\d{0,2}[ .-]\d{1,4}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    *[rf"(?<![\w+.,-])(?:1{sep})?[2-9]\d{{2}}{sep}\d{{3}}{sep}\d{{4}}(?!\w|[.,-]\d)" for sep in (r"\.", "-", " ")],
    r"(?<![\w+.,/-])0[1-9]\d{1,3}[ ./-]\d{3,4}[ -]?\d{2,5}(?!\w|[.,/-]\d)",
    r"(?<![\w+.,/-])0[1-9]\d{1,3}[ /-]\d{2,3}(?: \d{2,3}){2,3}(?!\w|[.,/-]\d)",
    *[rf"(?<![\w+.,/-])0[1-9](?:{sep}\d{{2}}){{4}}(?!\w|[.,/-]\d)" for sep in (r"\.", "-", " ")],
])
# Personal data by kind: pattern and number of characters needed.
ENTITIES = [
    ("email", r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", 6),
    ("card", r"(?<![\d.])(?!00[1-9]\d{0,2}[ -])\d(?:[ -]?\d){12,18}(?![\d.]*\d)", 13),
    ("ip", r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)", 7),
    ("phone", PHONE, 9),
]
# Words of names are given names by gender, family names (all others) and initials.
KINDS = [kind for kind, *_ in ENTITIES] + ["man", "woman", "family", "initial"]
TITLES = {"man": r"(?:Mr|Herr|Sr|M)\.?|г-н", "woman": r"(?:Mrs|Ms|Frau|Sra|Mme)\.?|г-жа"}
_START, _END = r"(?<![\p{L}\p{M}])", r"(?![\p{L}\p{M}])"
# Capitalised words that may follow a name without being part of it.
_OTHER = ("Mr|Mrs|Ms|Herr|Frau|Sr|Sra|Mme|Dr|Prof|The|This|That|He|She|It|They|We|You|But|And|Or|In|On|At|To|Of|For|From|"
          "With|Is|Was|Has|Had|When|Then|As|If|Er|Sie|Der|Die|Das|Und")
_WORD = (rf"(?!(?:{_OTHER}){_END})(?:\p{{Lu}}['’](?=\p{{Lu}}))?\p{{Lu}}[\p{{L}}\p{{M}}]++"
         rf"(?:-[\p{{L}}\p{{M}}]++|['’](?!(?:s|d|m|t|ll|re|ve){_END})[\p{{L}}\p{{M}}]++)*+")
_INITIALS = r"(?:\p{Lu}\.[ -]?)*"
_PARTICLE = "(?:de|del|della|di|da|do|dos|du|la|las|los|le|van|von|der|den|ter|ten|zu|af|al|el|bin|ibn|y|e) "
_BETWEEN = rf" (?:\p{{Lu}}\.[ -]?|\p{{Lu}} |{_PARTICLE})*"
# Given names by gender in Latin and Cyrillic script.
GIVEN = {
    ("man", False): "Adam Bruno David Emil Felix Hugo Jonas Karl Leon Martin Oscar Paul Simon Thomas Victor".split(),
    ("woman", False): "Anna Clara Diana Elena Emma Greta Ida Julia Laura Maria Nina Olivia Rosa Sofia Vera".split(),
    ("man", True): "Антон Борис Виктор Иван Игорь Максим Олег Павел Роман Фёдор".split(),
    ("woman", True): "Алла Анна Вера Дарья Елена Ирина Мария Нина Ольга София".split(),
}
SYLLABLES = {False: "ba de fi go ka le mi no pe ra so tu va we zi lan mer ton ber sen".split(),
             True: "ба ве го ди ка ле ми но пе ра со ту фа зи лан мер тон бер сен рук".split()}
# Upper-case letters by script, for initials.
LETTERS = ["".join(c for c in map(chr, range(*r)) if c.isupper()) for r in ((65, 91), (0xC0, 0x180), (0x386, 0x3AC), (0x400, 0x430))]


def normal(kind: Column, value: Column) -> Column:
    """The form that all mentions of one entity share: digits of numbers (without a leading 00), lower-case letters otherwise."""
    digits = kind.isin(KINDS.index("card"), KINDS.index("phone"))
    return F.when(digits, F.regexp_replace(value, r"^00|\D", "")).otherwise(F.lower(value))


def _draw(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a normal form; another one for each attempt.

    Names and mail addresses get longer with each attempt, so there are always enough of them.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt), 256)
    number = lambda i, n: F.pmod(F.conv(F.substring(digest, 1 + F.pmod(i * 4, F.lit(60)), F.lit(5)), 16, 10).cast("long") + i, F.lit(n)).cast("int")
    from_set = lambda letters, i: F.substring(F.lit(letters), number(i, len(letters)) + 1, F.lit(1))

    def scramble(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), from_set("0123456789", i))
                                        .when(c.rlike("[a-z]"), from_set("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)), "")

    one = lambda i: F.lit(i)
    email = F.concat(scramble(F.substring_index(value, "@", 1)), F.lit("@"),
                     scramble(F.substring_index(F.substring_index(value, "@", -1), ".", 1)),
                     F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(1), attempt), F.lit(".example"))
    address = F.concat_ws(".", *[(number(one(i), 254) + 1).cast("string") for i in range(4)])
    # Card numbers keep the issuer's first digit; phone numbers keep their first digit too.
    digits = F.concat(F.substring(value, 1, 1), scramble(F.substring(value, F.lit(2), F.length(value))))

    def name(words, first: int, last: Column, between: str) -> Column:
        pick = lambda script: F.array_join(F.transform(F.sequence(one(first), last), lambda i: F.get(
            F.array(*[F.lit(w) for w in words[script]]), number(i, len(words[script])))), between)
        return F.when(value.rlike(r"\p{IsCyrillic}"), pick(True)).otherwise(pick(False))

    given = lambda gender: name({script: GIVEN[gender, script] for script in (False, True)}, 0, attempt, "-")
    is_kind = lambda *names: kind.isin([KINDS.index(n) for n in names])
    return (F.when(is_kind("email"), email).when(is_kind("ip"), address).when(is_kind("man"), given("man"))
            .when(is_kind("woman"), given("woman")).when(is_kind("family"), F.initcap(name(SYLLABLES, 1, attempt + 4, "")))
            .otherwise(digits))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct entity (kind, value), unlike all others and all real values of its kind.

    Of entities that draw the same surrogate the least keeps it; the others draw again, until none is left.
    """
    checkpoint_dir(entities.sparkSession)
    real = entities.select("kind", "value").distinct().checkpoint()
    drawn = real.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", _draw(F.col("kind"), F.col("value"), F.col("attempt"), key))
        taken = real.select("kind", F.lower("value").alias("surrogate"), F.lit(True).alias("real"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"))
        keeper = first.withColumn("lower", F.lower("surrogate")).join(
            taken.withColumnRenamed("surrogate", "lower"), ["kind", "lower"], "left").select("kind", "surrogate", "first", "real")
        judged = drawn.join(keeper, ["kind", "surrogate"]).withColumn(
            "again", F.col("real").isNotNull() | (F.col("value") != F.col("first.value")))
        drawn = judged.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"),
                              "again", "surrogate").checkpoint()
        if not drawn.filter("again").limit(1).count():
            return drawn.select("kind", "value", "surrogate")
        drawn = drawn.select("kind", "value", "attempt")


def _in_format(surrogate: Column, mention: Column) -> Column:
    """Write the surrogate's digits into the mention's punctuation, after its leading 00 if it has one."""
    pieces = F.split(F.regexp_replace(mention, "^00", ""), r"\d")
    return F.concat(F.regexp_extract(mention, "^(?:00)?", 0), F.array_join(F.transform(pieces, lambda p, i: F.when(i == 0, p).otherwise(
        F.concat(F.substring(surrogate, i, F.lit(1)), p))), ""))


def _other_initial(letter: Column, key: str) -> Column:
    """Another letter of the same script; different letters stay different."""
    old = new = ""
    for letters in LETTERS:
        order = sorted(letters, key=lambda c: sha256(f"{key}|{c}".encode()).digest())
        old, new = old + "".join(order), new + "".join(order[1:] + order[:1])
    return F.translate(letter, old, new)


def with_people(docs: DataFrame) -> DataFrame:
    """Add the lower-case words of all names that follow a title in ``text``, and a pattern of their mentions.

    ``man`` and ``woman`` hold given names, ``family`` all others; ``mention`` is NULL where there are none.
    """
    full = lambda title: F.regexp_extract_all("text", F.lit(
        rf"{_START}(?:{title})[ \n\x{{A0}}](?:(?:Dr|Prof)\.? )*({_INITIALS}(?:{_PARTICLE})*{_WORD}(?:{_BETWEEN}{_WORD})*)"), F.lit(1))
    words = lambda title: F.transform(full(title), lambda name: F.regexp_extract_all(name, F.lit(_WORD), F.lit(0)))
    lower = lambda names: F.array_distinct(F.transform(names, F.lower))
    given = lambda names: lower(F.transform(F.filter(names, lambda w: F.size(w) > 1), lambda w: F.get(w, F.lit(0))))
    family = lambda names: F.flatten(F.transform(names, lambda w: F.when(F.size(w) > 1, F.slice(w, 2, F.size(w))).otherwise(w)))
    split = docs.select("*", *[words(title).alias(f"{gender}_names") for gender, title in TITLES.items()])
    found = split.select(*docs.columns, given(F.col("man_names")).alias("man"), given(F.col("woman_names")).alias("woman"),
                         lower(F.concat(family(F.col("man_names")), family(F.col("woman_names")))).alias("family"))
    # Longer names go before their own beginnings.
    known = F.concat(F.lit(r"(?=\p{Lu})(?iu:"), F.array_join(F.sort_array(F.concat("man", "woman", "family"), asc=False), "|"), F.lit(f"){_END}"))
    return found.withColumn("mention", F.when(F.size("family") > 0, F.concat(
        F.lit(_START + _INITIALS), known, F.lit(f"(?:{_BETWEEN}"), known, F.lit(")*"))))


def _name_parts(mention: Column, start: Column) -> Column:
    """Words and initials of a name as (start, end, mention, last)."""
    return F.transform(find_spans(mention, 0, rf"{_WORD}|\p{{Lu}}", 0, 1), lambda p: F.struct(
        (start + p["start"]).alias("start"), (start + p["end"]).alias("end"),
        F.substring(mention, p["start"] + 1, p["end"] - p["start"]).alias("mention"), (p["end"] == F.length(mention)).alias("last")))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``row`` (the whole input row), the new ``text`` and the number of replaced entities, ``n_entities``.

    Where mentions overlap the first wins. NULL texts stay NULL, texts without personal data stay as they are, and
    repeated rows are changed alike.
    """
    text, name, initial = F.coalesce("text", F.lit("")), KINDS.index("family"), KINDS.index("initial")
    spans = F.sort_array(F.concat(*[find_spans(text, i, p, 0, least) for i, (_, p, least) in enumerate(ENTITIES)],
                                  find_spans(text, name, F.col("mention"), 0, 1)))
    start = F.struct(F.lit(0).alias("at"), F.filter(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("kind"), F.lit(0).alias("end"))),
                                                    lambda s: F.lit(False)).alias("kept"))
    apart = F.aggregate(spans, start, lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(
        F.struct(s["end"].alias("at"), F.concat(acc["kept"], F.array(s)).alias("kept"))), lambda acc: acc["kept"])
    keyed = docs.select(packed(docs), F.xxhash64("doc_id", text).alias("key"), F.xxhash64(text, F.lit(1)).alias("other"), F.col("text").alias("text"))
    found = with_people(keyed).withColumn("spans", F.when(F.size(spans) > 0, apart))
    whole = (found.filter("spans IS NOT NULL").select("key", "other", "man", "woman", "family", F.explode(F.transform("spans", lambda s: F.struct(
        s["start"].alias("of"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]).alias("whole")))).alias("s"))
        .select("key", "other", "man", "woman", "family", "s.*"))
    itself = F.array(F.struct(F.col("of").alias("start"), "end", F.col("whole").alias("mention"), F.lit(True).alias("last")))
    parts = whole.select("key", "other", "man", "woman", "family", "of", "kind", F.explode(
        F.when(F.col("kind") == name, _name_parts(F.col("whole"), F.col("of"))).otherwise(itself)).alias("p"))
    # A word that is both a given and a family name is a given name before other words.
    is_given = lambda gender: F.array_contains(gender, F.lower("p.mention")) & ~(F.col("p.last") & F.array_contains("family", F.lower("p.mention")))
    kind = (F.when(F.col("kind") != name, F.col("kind")).when(F.length("p.mention") == 1, initial)
            .when(is_given("man"), KINDS.index("man")).when(is_given("woman"), KINDS.index("woman")).otherwise(name))
    mentions = (parts.select("key", "other", "of", kind.alias("kind"), "p.start", "p.end", "p.mention").distinct()
                .withColumn("value", normal(F.col("kind"), F.col("mention"))).checkpoint())
    named = mentions.join(surrogate_table(mentions.filter(F.col("kind") != initial), key), ["kind", "value"], "left")
    digits = F.col("kind").isin(KINDS.index("card"), KINDS.index("phone"))
    capitals = (F.col("kind") >= KINDS.index("man")) & (F.col("mention") == F.upper("mention"))
    new = (F.when(digits, _in_format(F.col("surrogate"), F.col("mention"))).when(F.col("kind") == initial, _other_initial(F.col("mention"), key))
           .when(capitals, F.upper("surrogate")).otherwise(F.col("surrogate")))
    edits = named.groupBy("key", "other").agg(F.sort_array(F.collect_list(F.struct(
        "start", "end", new.alias("new"), "of"))).alias("edits")).withColumnsRenamed({"key": "edit_key", "other": "edit_other"})
    joined = keyed.join(edits, (F.col("key") == F.col("edit_key")) & (F.col("other") == F.col("edit_other")), "left")
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    written = F.aggregate("edits", begin, lambda acc, e: F.struct(e["end"].alias("at"), F.concat(
        acc["out"], F.substring(F.col("text"), acc["at"] + 1, e["start"] - acc["at"]), e["new"]).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    return joined.select("row", F.when(F.col("edits").isNull(), F.col("text")).otherwise(written).alias("text"),
                         F.when(F.col("edits").isNull(), 0).otherwise(F.size(F.array_distinct("edits.of"))).cast("long").alias("n_entities"))


def replace_in_documents(spark, folder: str, key: str = "parkline") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    changed = pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), key)
    return changed.select("row.doc_id", "text", F.greatest("n_entities", F.lit(0)).alias("n_entities"))
