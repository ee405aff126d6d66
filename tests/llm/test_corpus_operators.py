"""Corpus operators against brute-force versions and exact round trips, with odd rows among the input."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkline.llm import bpe, mixing, quality, secret_scan, sharding, shingle_join, spotsigs, surrogates, url_trust, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, taken string"


@pytest.fixture(scope="module")
def rows():
    """Documents with near copies, repeated and NULL texts, a repeated row and a column whose name operators use too."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "été", "Straße.\n", "a b", "x　"]
    seeds = [[draw.choice(words) for _ in range(draw.choice([1, 4, 9, 30, 120]))] for _ in range(30)]
    made = []
    for i in range(240):
        text = list(draw.choice(seeds))
        for _ in range(draw.choice([0, 0, 1, 2])):
            text[draw.randrange(len(text))] = draw.choice(words)
        made.append((i, " ".join(text), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None]), "own"))
    made += [(240, None, "en", "a", None), (241, "", None, None, None), (242, " \n\t ", "en", "b", None)]
    return made + [made[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    least = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and least[j] < least[i] and 100 * len(a & b) >= 80 * len(a | b):
                    least[i], changed = least[j], True
    want = Counter((r[0], len(s), c) for r, s, c in zip(rows, sets, least, strict=True))
    assert Counter(map(tuple, shingle_join.near_duplicates(docs).collect())) == want
    assert shingle_join.near_duplicates(empty).count() == 0
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c in least})


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for size in [4, 5, 9, 40, 300]:
        for _ in range(60):
            whole = np.unique(draw.integers(0, 2 ** 64, size, dtype="u8"))
            part = np.sort(draw.permutation(whole)[:-(-size * 8 // 10)])
            common = np.sort(draw.permutation(whole)[:size // 3])
            both = [set(shingle_join.signatures(s, common).tolist()) for s in (whole, part)]
            assert both[0] & both[1]


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs, rows, empty):
    import tiktoken

    ranks = bpe.read_ranks(bpe.rank_file())
    whole = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode(bpe.encode(docs, ranks), ranks).select("row.doc_id", "ids", "decoded").collect()
    want = Counter((r[0], np.array(whole.encode_ordinary(r[1] or ""), "<u4").tobytes(), (r[1] or "").encode()) for r in rows)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found) == want
    assert bpe.encode(empty, ranks).count() == 0


def test_mix_meets_its_targets(docs, empty):
    shares = mixing.allocate(docs).cache()
    for r in shares.groupBy("row.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                              F.sum("size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 1 and r.target <= 3 * r.size
    total = shares.agg(F.sum("taken"), F.sum("size")).first()
    assert abs(total[0] - total[1]) <= 4 and shares.filter("taken > 3 * size").count() == 0
    mixed = mixing.mixed_documents(docs)
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == total[0]
    assert mixed.columns == docs.columns and mixing.allocate(empty).count() == 0


def test_measures_equal_brute_force(docs, rows):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = quality.judge(docs, labels).select("row.doc_id", "measures.n_words", "measures.n_repeat_words").collect()
    want = []
    for doc_id, text, *_ in rows:
        words, windows = WORD.findall(text or ""), defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        want.append((doc_id, len(words), len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)})))
    assert Counter(map(tuple, found)) == Counter(want)


def test_a_cutoff_needs_enough_good_documents(spark):
    def cutoffs(good):
        texts = [(i, "plain words " * 9, "en") for i in range(good)] + [(-1 - i, "j# u# n# k# " * 9, "en") for i in range(50)]
        docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
        return quality.safe_cutoffs(docs, docs.select("doc_id", (F.col("doc_id") >= 0).cast("int").alias("quality"))).count()
    assert (cutoffs(100), cutoffs(3000)) == (0, 1)


def test_split_credentials_are_reported_only_together(spark):
    # Credentials made up for this test.
    texts = ["user=admin7 and password: hunter22", "user=admin7 alone", "user=admin7 " + "x " * 200 + "password: hunter22",
             "é token = 'abcdef1'", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in secret_scan.scan(docs).select("row.doc_id", secret_scan.spans_text(F.col("spans")).alias("s")).collect()}
    assert found == {0: "identifier:0:11,assign:16:34", 1: "", 2: "identifier:0:11,assign:412:430", 3: "assign:2:18", 4: ""}
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(docs).collect()}
    assert clean[0] == "[identifier] and [assign]" and clean[1] == texts[1] and clean[3] == "é [assign]'"


def test_split_credentials_link_within_a_section(spark):
    # Credentials made up for this test.
    keys = ["q7Rk2" * 4, "Zx81" * 8, "a9-Bc_4d" * 5 + "w2Q=", "k3J/+" * 12 + "Ab12", "R4t_" * 22]
    settings = "[mail]\nlogin = admin7\n" + "colour = blue\n" * 400
    texts = [f"login: admin7\n{'colour: blue' * 30}\n{k}\n" for k in keys] + [
        settings + keys[0], settings + "[other]\n" + "size = 4\n" * 40 + keys[0], "login: " + keys[0], keys[0],
        "login: admin7, see /Guides/2023/Some-Long-Title-Of-A-Page"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(docs).collect()}
    assert [i for i in range(6) if "[key]" not in clean[i] or "[identifier]" not in clean[i] or keys[i % 5] in clean[i]] == []
    assert [clean[i] for i in range(6, 10)] == texts[6:]


def test_links_do_not_depend_on_the_length_of_the_document(spark):
    # Credentials made up for this test.
    pairs = ["login: admin7\n# Keys\n" + "size = 4\n" * 40 + "q7Rk2" * 4, "login: admin7\n" + "size = 4\n" * 40 + "q7Rk2" * 4]
    texts = pairs + [p + "\n" + "plain words " * 800 for p in pairs]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: len(r.spans) for r in secret_scan.scan(docs).collect()}
    assert found == {0: 0, 1: 2, 2: 0, 3: 2}


def test_texts_that_share_an_id_both_stay(spark):
    rows = [(1, "one two three four five six seven", "a"), (1, "quite another text about other things", "b"),
            (1, "quite another text about other things", "c"), (2, "one two three four five six seven", "d"),
            (None, "one two three four five six seven", "e"), (None, "a text without any id at all", "f"), (3, None, "g"), (3, None, "g")]
    kept = shingle_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, id string"))
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept.collect()) == sorted([
        (1, rows[0][1]), (1, rows[1][1]), (0, rows[5][1]), (3, ""), (3, "")])


def test_surrogates_keep_kind_format_and_identity(spark):
    # People and numbers made up for this test.
    texts = ["Mr. John Smith, +1 (222) 555-1234", "Mr. John Smith, +1 222 555 1234", "Mrs Ada Byron x.y1@mail.example.com", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.row.doc_id: r.text for r in surrogates.pseudonymise(docs, "key").collect()}
    assert re.fullmatch(r"Mr\. \w+ \w+, \+1 \(\d{3}\) \d{3}-\d{4}", new[0]) and "Smith" not in new[0]
    assert re.sub(r"\D", "", new[0]) == re.sub(r"\D", "", new[1]) and new[0][:15] == new[1][:15]
    assert new[2].split()[1] in surrogates.GIVEN["woman", False] and "mail" not in new[2] and new[3] is None


def test_all_mentions_of_a_person_share_a_surrogate(spark):
    # People made up for this test.
    texts = ["Mr. John F. Kennedy came. Kennedy's friend John Kennedy left, and KENNEDY slept. Mr. Kennedy", "Mr. Kennedy",
             "Sr. Juan Carlos García y López; García", "John Kennedy", "Mrs. Anne O'Brien-Smith The end. O'Brien-Smith", "M. de Villiers. Villiers"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.row.doc_id: r for r in surrogates.pseudonymise(docs, "key").collect()}
    new = {i: r.text for i, r in rows.items()}
    given, initial, family = re.match(r"Mr\. (\w+) (\w)\. (\w+) came", new[0]).groups()
    assert new[0] == (f"Mr. {given} {initial}. {family} came. {family}'s friend {given} {family} left, and {family.upper()} slept. Mr. {family}")
    assert given in surrogates.GIVEN["man", False] and initial != "F" and rows[0].n_entities == 5
    assert new[1] == f"Mr. {family}" and new[3] == texts[3]
    assert re.fullmatch(r"Sr\. [\w-]+ \w+ (\w+) y \w+; \1", new[2]) and not re.search("Juan|Carlos|García|López", new[2])
    assert re.fullmatch(r"Mrs\. [\w-]+ (\w+) The end\. \1", new[4]) and "Brien" not in new[4]
    assert re.fullmatch(r"M\. de (\w+)\. \1", new[5]) and "Villiers" not in new[5]


def test_phone_numbers_in_national_and_dotted_formats(spark):
    # Numbers made up for this test.
    phones = ["555-123-4567", "555.123.4567", "1-800-555-1234", "030 1234567", "0171/1234567", "020 7946 0958", "01 23 45 67 89",
              "0049 30 1234567", "+49 30 1234567", "+1 555.123.4567", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "(030) 123-4567"]
    others = ["2023-10-12", "12.05.2023", "01/02/2023 10:15", "05-12-2023", "1.234.567,00", "$1,234,567.89", "+1.234.567", "1 234 567 890",
              "1234567890", "0301234567", "id 100-200-300", "3.14159265358", "2020-2021"]
    docs = spark.createDataFrame(list(enumerate(f"a {t}, b" for t in phones + others)), "doc_id long, text string")
    new = {r.row.doc_id: r.text[2:-3] for r in surrogates.pseudonymise(docs, "key").collect()}
    shape = lambda text: re.sub(r"\d", "0", text)
    assert [t for i, t in enumerate(phones) if new[i] == t or shape(new[i]) != shape(t)] == []
    assert [new[len(phones) + i] for i in range(len(others))] == others
    assert new[7][2:] == new[8][1:]


def test_surrogates_never_run_out(spark, monkeypatch):
    # Names and addresses made up for this test: more than there are short surrogates.
    monkeypatch.setattr(surrogates, "SYLLABLES", {False: ["ba", "de"], True: ["ба", "ве"]})
    values = [(k, f"name{i}") for i in range(40) for k in ("man", "family")] + [("email", f"a@b.x{i}") for i in range(900)]
    entities = spark.createDataFrame([(surrogates.KINDS.index(k), v) for k, v in values], "kind int, value string")
    drawn = surrogates.surrogate_table(entities, "key").collect()
    assert len(drawn) == len({(r.kind, r.surrogate) for r in drawn}) == len(values)


def test_fingerprints_follow_the_text(docs, rows):
    found = {r.row.doc_id: r for r in spotsigs.compare_with_next(docs.filter("doc_id <> 5")).collect()}
    texts = {r[0]: r[1] or "" for r in rows if r[0] != 5}
    order = sorted(texts)
    for i, doc_id in enumerate(order):
        text, follow = texts[doc_id], texts[order[(i + 1) % len(order)]]
        half = len(text) // 2
        assert found[doc_id].edited_sha256 == hashlib.sha256((text[:len(text) - half] + follow[:half]).encode()).hexdigest()
        assert 0 <= found[doc_id].near_edited <= 1
    by_text = defaultdict(set)
    for doc_id, text in texts.items():
        by_text[text].add(found[doc_id].fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_shards_are_even_and_growth_moves_little(docs, empty):
    records = sharding.with_slots(docs)
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).cache()
    first = sharding.edit_slot_map(sizes.drop("rows"), 4).cache()
    loads = [r[1] for r in first.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("bytes")).collect()]
    assert len(loads) == 4 and max(loads) < 1.1 * min(loads)
    grown = sharding.edit_slot_map(sizes.drop("rows"), 5, first).withColumnRenamed("shard", "new")
    moved = first.join(grown, "virtual_slot").filter("shard <> new")
    assert 0 < moved.count() < 0.35 * first.count()
    slots = defaultdict(list)
    for r in sharding.place_in_shards(records, sizes, first).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archives_give_back_long_payloads(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20_000
    pages = [(1, "http://a/\r\nb", "x" * 999), (2, None, "x" * 999), (3, "u", long), (4, "u", long), (4, "u", long), (5, "u", None)]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = warc.read_records(spark, path)
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(records).collect())
    size = len(long.encode())
    assert found == Counter([(1, 999, "response", None), (2, 999, "response", None), (3, size, "revisit", 4),
                             (4, size, "response", None), (4, size, "response", None), (5, 0, "response", None)])
    broken = warc.reassemble(records.filter("segment IS NULL OR segment <> 2"))
    assert broken.filter("status = 'missing segment'").count() == 2


def test_url_rules_and_link_graph(spark):
    link = lambda host: f'<a href="https://{host}/">'
    pages = [(1, "http://good.org/fr/", link("friend.io")), (2, "http://spam.net/x", ""), (3, "http://fan.io/", link("spam.net")),
             (4, "http://friend.io/", ""), (5, "no url", None), (6, None, None), (7, "HTTP://A.Example.NET/en/?q", "")]
    found = {r.row.page_id: (r.host, r.rule, r.verdict) for r in url_trust.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: ("good.org", "org/fr/", "allow"), 2: ("spam.net", "net/", "block"), 3: ("fan.io", None, "block"),
                     4: ("friend.io", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
                     7: ("a.example.net", "example.net/en/", "allow")}
