"""Corpus operators against plain versions of what they compute, on small made-up documents.

The words are drawn at random; credentials and insults are invented for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from starpost.llm.decontamination import leaks
from starpost.llm.fingerprints import changed_paragraphs, fingerprint, likeness
from starpost.llm.language import learn_profiles, predict_languages
from starpost.llm.near_duplicates import near_duplicates
from starpost.llm.packing import best_fit, pack
from starpost.llm.queries import packed_sequences
from starpost.llm.secret_scan import RULES, Rule, redacted, span_list, with_findings
from starpost.llm.sharding import shard
from starpost.llm.tokens import token_counts
from starpost.llm.toxicity import grade_severity, learn_severity, without_toxic
from starpost.llm.urls import Rule as AddressRule
from starpost.llm.urls import judge_pages

SCHEMA = "doc_id long, text string, source string, size string, key string, lang string"


def prose(seed, n, words="alder birch cedar dune ember frost grove heath isle jetty knoll larch marsh north ocean".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "s", "en", "ing"]) for _ in range(n))


def table(spark, rows):
    """Documents of (id, text), with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", "x", None, None) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id"), (5, "word " * 30_000),
       (6, "é漢😀 " * 20), (7, "one")]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


# ------------------------------------------------------------ near-duplicates

def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for family in range(12):
        words = prose(family, 120).split()
        for _ in range(rng.choice([1, 3, 30])):
            copy = list(words)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, rows[3][1].upper())]
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_of_odd_rows(spark, odd):
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()), key=str)
    assert got == sorted([(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (4, 4, True), (None, None, True),
                          (5, 5, True), (6, 6, True), (7, 4, False)], key=str)


# ------------------------------------------------------------ fingerprints

def test_fingerprints_show_equality_and_edits(spark):
    text = "\n".join(prose(k, 20) for k in range(9)) + "\n\n" + prose(9, 30)
    edited = text.replace(text.split("\n")[3], prose(77, 20))
    rows = [(1, text, text), (2, text, edited), (3, text, prose(50, 200)), (4, None, ""), (5, "a b", "a  b"), (6, "a", None)]
    df = spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = {r.id: r for r in df.select("id", "a", "b", likeness(F.col("a"), F.col("b")).alias("near"),
                                      changed_paragraphs(F.col("a"), F.col("b")).alias("changed")).collect()}
    assert got[1].a == got[1].b and got[1].near == 1 and got[1].changed == []
    assert 0.8 < got[2].near < 1 and got[2].changed == [3]
    assert got[3].near == 0 and got[4].near == 1 and got[5].a != got[5].b and got[6].near == 0


def tree(text):
    """The fingerprint in plain Python."""
    def sha(x):
        return hashlib.sha256(x.encode()).hexdigest()

    leaves = [[[sha(run) for run in re.findall(r"(?:\s*\S+){1,8}\s*|\s+", paragraph, re.ASCII)]
               for paragraph in section.split("\n")] for section in (text or "").split("\n\n")]
    root = sha(",".join(sha(",".join(sha("".join(runs)) for runs in section)) for section in leaves))
    return f"{root[:32]}:" + "/".join(".".join("".join(x[:8] for x in runs) for runs in section) for section in leaves)


def run_once(df):
    """What Spark computes once a row although the last projection uses it several times."""
    found = df.sparkSession._jvm.org.apache.spark.sql.catalyst.expressions.EquivalentExpressions(False)
    columns = df._jdf.queryExecution().optimizedPlan().expressions()
    for i in range(columns.size()):
        found.addExprTree(columns.apply(i), getattr(found, "addExprTree$default$2")())
    return found.getCommonSubexpressions().mkString("\n")


def test_fingerprints_equal_a_plain_tree_and_digest_a_text_once(spark):
    texts = [None, "", " ", "\n", "\n\n", "\n\n\n", "a", " a b ", "a\n\n\nb\n", "a/b.c:d\n.\n\n/", "\u00a0é\t漢字 \r\n x",
             prose(1, 8), prose(2, 9), prose(3, 16) + " ", prose(4, 70) + "\n" + prose(5, 3) + "\n\n" + prose(6, 40)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprint(F.col("text")).alias("print"))
    assert [r.print for r in df.collect()] == [tree(t) for t in texts]
    assert "regexp_extract_all" in run_once(df)


def test_likeness_reads_the_leaves_of_a_fingerprint_once(spark):
    a, b, c = "0" * 32 + ":" + "aaaaaaaabbbbbbbb.aaaaaaaa", "1" * 32 + ":bbbbbbbb/cccccccc", "2" * 32 + ":"
    rows = [(a, a, b), (a, b, c), (b, a, b), (c, c, a), (a, a[:32] + ":cccccccc", None), (None, a, None), (c, "3" * 32 + ":.", b)]
    df = spark.createDataFrame(rows, "x string, y string, z string").select(
        likeness(F.col("x"), F.col("y")), likeness(F.col("x"), F.col("z")))
    assert [tuple(r) for r in df.collect()] == [(1, 0.5), (0.5, 0), (0.5, 1), (1, 0), (1, None), (None, None), (0, 0)]
    assert sorted(re.findall(r"^array_distinct\(regexp_extract_all\(substring_index\((\w)#", run_once(df), re.M)) == ["x", "y", "z"]


@pytest.mark.parametrize("short", [lambda b: xxhash.xxh64_intdigest(b, 42) >> 32, lambda b: hashlib.sha256(b).digest()[:4]])
def test_roots_differ_where_short_digests_agree(spark, short):
    met = {}
    pairs = [(met[key], word) for word in (f"word{k}" for k in range(400_000))
             for key in [short(word.encode())] if met.setdefault(key, word) != word]
    df = spark.createDataFrame(pairs, "a string, b string").select(*(
        F.substring_index(fingerprint(F.col(c)), ":", 1).alias(c) for c in "ab"))
    assert pairs and df.where("a = b").count() == 0


# ------------------------------------------------------------ decontamination

def test_leaks_also_with_other_values(spark, odd):
    item = "A train leaves Berlin at 9 and covers 120 km in 3 hours while Berlin sleeps so how fast is it going then"
    other = item.replace("Berlin", "Madrid").replace("120", "450").replace("3", "5")
    mixed = item.replace("Berlin", "Madrid", 1)  # the rest is copied word for word
    torn = other.replace("Madrid", "Lisbon", 1)  # one name became two, and no long run is copied
    docs = [(1, prose(1, 50) + " " + item + " " + prose(2, 50)), (2, prose(3, 9) + " " + other), (3, mixed), (4, prose(4, 90)), (5, torn)]
    items = spark.createDataFrame([(7, item), (8, None), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_values for r in leaks(table(spark, docs), items).collect()}
    assert got == {(1, 7): 0, (2, 7): 3, (3, 7): 1}
    assert leaks(odd, items).count() == 0
    assert leaks(table(spark, docs), items.limit(0)).count() == 0


def test_leaks_of_short_items_inside_longer_texts(spark):
    # Made-up items of 1, 4 and 9 words.
    items = [(1, "quibberish"), (2, "Who painted the heron?"), (3, "Days pass slowly when nobody counts the old boats")]
    docs = [(10 * i + k, f"{prose(i, 30)}{end} {item} {prose(i + 5, 30)}")
            for i, item in items for k, end in enumerate([".", "", " 12"])]
    got = {(r.doc_id, r.item_id, r.matched) for r in leaks(
        table(spark, docs + [(99, prose(9, 60))]), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(d, d // 10, 1.0) for d, _ in docs}


def test_leaks_of_copied_runs_and_of_items_full_of_values(spark):
    # Made-up items; the second and third are mostly names and numbers.
    story = "we counted 3 boats and 4 nets near the old pier while 3 men slept under a tree and nobody said any word at all that day"
    items = [(1, story), (2, "see Anna 12 Berta 15 Carla 18 Dora 21 Emma 24 Frida 27"), (3, "Quibberish")]
    docs = [(1, story.replace("3", "5", 1)), (2, story.replace("3", "5").replace("4", "5"))]
    docs += [(3, f"{prose(1, 30)} {items[1][1]} {prose(2, 30)}"), (4, f"{prose(3, 30)} Quibberish {prose(4, 30)}")]
    docs += [(5, items[1][1].replace("1", "7").replace("2", "8")), (6, f"{prose(5, 30)} Balderdash {prose(6, 30)}")]
    got = {(r.doc_id, r.item_id): r.changed_values for r in leaks(
        table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(1, 1): 1, (2, 1): 2, (3, 2): 0, (4, 3): 0}


# ------------------------------------------------------------ packing

def test_best_fit_takes_the_tightest_compatible_sequence():
    items = [(70, 0, 0), (60, 1, 1), (30, 0, 2), (30, 2, 1), (10, 3, 3)]
    # 30 of source 0 skips the tighter first sequence, which holds source 0; 30 of cluster 1 skips the second.
    assert best_fit(items, 100) == [(0, 0), (1, 0), (1, 60), (0, 70), (1, 90)]


def test_packing_keeps_every_word_and_every_conflict_rule(spark, odd):
    rows = [(i, prose(i % 40, 20 + 37 * i % 700)) for i in range(300)] + [(900, prose(1, 5000))]
    got = pack(table(spark, rows), capacity=1000).toPandas()
    assert got.groupby("doc_id").n_words.sum().to_dict() == {i: len(t.split()) for i, t in rows}
    texts = dict(rows)
    for _, held in got.groupby("sequence_id"):
        held = held.sort_values("position")
        assert (held.position + held.n_words).max() <= 1000
        assert held.position.tolist() == [0, *(held.position + held.n_words).tolist()[:-1]]
        assert len(held) == (held.doc_id % 3).nunique() == held.doc_id.map(texts).nunique()
    assert pack(odd).groupBy().sum("n_words").first()[0] == sum(len((t or "").split()) for _, t in ODD)
    assert pack(odd.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    # Made-up documents of one source each; every text has a copy with another last letter, some without an id.
    rows = [(i if i % 7 else None, prose(i // 2, 60) + "xy"[i % 2], f"s{i}") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = packed_sequences(spark, str(tmp_path)).where("doc_id is not null").toPandas()
    assert len(got) == sum(i is not None for i, _, _ in rows) and got.sequence_id.nunique() == 2
    for _, held in got.groupby("sequence_id"):
        assert (held.doc_id // 2).is_unique


# ------------------------------------------------------------ languages

def test_languages_of_held_out_documents(spark, odd):
    words = {"xx": "lomi tara sune", "yy": "krazt obelg wurp"}
    rows = [(i, prose(i, 60, words[lang].split()), lang) for i in range(80) for lang in [["xx", "yy"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in predict_languages(docs.where("doc_id >= 60"), profiles).collect()}
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, _, lang in rows[60:])
    assert [(r.lang_pred, r.score) for r in predict_languages(odd, profiles).where("doc_id < 4").collect()] == [("und", 0)] * 3
    assert {r.lang_pred for r in predict_languages(odd, learn_profiles(docs.limit(0))).collect()} == {"und"}


# ------------------------------------------------------------ secrets

def test_secret_spans_equal_a_plain_scan(spark, tmp_path):
    rng = random.Random(2)
    parts = ["password", "token", "API_KEY", "secret", "=", ": ", '"', " ", "abcd1234", "short", "AKIA", "ABCDEF123456789", "\n",
             "0123456789abcdef" * 2, "é😀", "f" * 31, "'", "=="]
    rows = [(i, "".join(rng.choices(parts, k=12))) for i in range(400)] + [(900, None), (901, "")]
    assign = re.compile(RULES[0].pattern.replace("(?i:", "(?:"), re.I)

    def plain(text):
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))

    got = with_findings(table(spark, rows), str(tmp_path / "ledger")).select(
        "doc_id", span_list(F.col("findings")).alias("spans"), redacted(F.col("text"), F.col("findings")).alias("text"))
    got = {r.doc_id: r for r in got.collect()}
    assert {i: got[i].spans for i in got} == {i: plain(t or "") for i, t in rows}
    assert sum(bool(r.spans) for r in got.values()) > 50
    assert all(not plain(r.text or "") or "[secret]" in r.text for r in got.values())


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    ledger, rules = str(tmp_path / "ledger"), RULES[:2]
    first = table(spark, [(1, "token=abcdefgh1"), (2, "token=abcdefgh1"), (3, "AKIA" + "B" * 16)])
    scanned = lambda: sorted((r.blob[:6], r.rules) for r in spark.read.parquet(ledger).collect())
    assert [len(r.findings) for r in with_findings(first, ledger, rules).orderBy("doc_id").collect()] == [1, 1, 1]
    once = scanned()
    assert len(once) == 2 and with_findings(first, ledger, rules).count() == 3 and scanned() == once
    newer = (RULES[0], Rule("access", "AKIA[A-Z]+", 0, 30, version=2))
    got = with_findings(first, ledger, newer).orderBy("doc_id").collect()
    assert [len(r.findings) for r in got] == [1, 1, 0]
    assert [rules for _, rules in scanned()].count(["access@2"]) == 2


# ------------------------------------------------------------ toxicity

def test_toxicity_on_held_out_documents(spark, odd):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        words = prose(i, 80).split()
        for _ in range(rng.choice([1, 3, 9]) if i % 4 == 0 else 0):
            words.insert(rng.randrange(80), rng.choice(["grobnik", "snarfel", "blorpish"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs, marked = table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = learn_severity(docs, marked.where("doc_id < 300"))
    got = {r.doc_id: r for r in grade_severity(docs.where("doc_id >= 300"), model).collect()}
    assert all(r.toxic == (i % 4 == 0) for i, r in got.items())
    many = [r.severity for i, r in got.items() if len(set(rows[i][1].split()) & {"grobnik", "snarfel", "blorpish"}) == 3]
    few = [r.severity for i, r in got.items() if len(set(rows[i][1].split()) & {"grobnik", "snarfel", "blorpish"}) == 1]
    assert min(many) > max(few) > 0.5
    assert without_toxic(odd, model).count() == len(ODD)
    assert not grade_severity(docs, learn_severity(docs, marked.limit(0))).where("toxic").count()


# ------------------------------------------------------------ addresses

def test_address_verdicts(spark):
    rules = [AddressRule("net", "/", "block"), AddressRule("good.net", "/en/", "allow")]
    urls = ["http://x.net/a", "HTTP://A.Good.NET/en/1", "http://good.net/EN/1", "http://notgood.net/en/1", "http://net?x", None,
            "no address", "http://internet/a"]
    urls += [f"http://shop{i}.net/buy/pills{i}" for i in range(80)] + [f"http://good.net/en/reading{i}" for i in range(80)]
    urls += ["http://else.org/en/reading7", "http://else.org/buy/pills7"]
    got = [r for r in judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
           .orderBy("page_id").collect()]
    assert [r.rule for r in got[:8]] == ["net/", "good.net/en/", "net/", "net/", None, None, None, None]
    assert (got[1].host, got[1].path, got[4].host, got[4].path, got[5].host) == ("a.good.net", "/en/1", "net", "", "")
    assert [r.verdict for r in got[-2:]] == ["allow", "block"] and got[5].verdict == "allow"


# ------------------------------------------------------------ shards

def test_shards_are_even_and_complete(spark, odd):
    rows = [(i, prose(i, 5 + i % 90)) for i in range(900)] + [(i, "the same text again") for i in range(900, 1500)]
    got = shard(table(spark, rows), 10).toPandas()
    assert got.text_crc32.tolist() == [zlib.crc32(dict(rows)[i].encode()) for i in got.doc_id]
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    slots = defaultdict(list)
    for r in got.itertuples():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard(odd, 3).count() == len(ODD) and shard(odd.limit(0), 3).count() == 0


# ------------------------------------------------------------ tokens

def test_token_counts_equal_whole_encodings(spark, odd):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, rng = Tokenizer.from_file(file), random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "it's", "a", "B12", "!?", "漢", "<|endoftext|>", "'s"]
    rows = [(i, "".join(rng.choices(parts, k=15))) for i in range(500)] + ODD
    got = sorted((hashlib.md5(str(r.doc_id).encode()).hexdigest(), r.n_bytes, r.n_tokens, r.over_limit)
                 for r in token_counts(table(spark, rows), file).collect())
    assert got == sorted((hashlib.md5(str(i).encode()).hexdigest(), len((t or "").encode()), n, n > 512) for i, t in rows
                         for n in [len(encoder.encode(t or "", add_special_tokens=False))])


def test_ordinary_phrases_are_no_leaks_of_short_items(spark):
    # Made-up questions and sentences.
    items = [(1, "Who was Einstein?"), (2, "When did Rome fall?"), (3, "How many old boats can one man row to Malta before 9?")]
    docs = [(1, "My aunt asked who was Peter and nobody knew"), (2, "We saw when did Anna fall asleep"),
            (3, "She asked me: Who was Einstein? Nobody knew."), (4, "Tell me when did Rome fall? Long ago."),
            (5, "Quick: How many old boats can one man row to Crete before 7?")]
    got = {(r.doc_id, r.item_id) for r in leaks(
        table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(3, 1), (4, 2), (5, 3)}


def test_leaks_of_plain_words_equal_brute_force(spark):
    """Without names and numbers, a leak is a run of 13 equal words, or the whole of a shorter item."""
    rng = random.Random(8)
    vocabulary = ["heron", "pike", "reed", "otter", "mud"]
    items = [(i, rng.choices(vocabulary, k=rng.choice([3, 7, 8, 12, 13, 30]))) for i in range(30)]
    docs = []
    for i in range(150):
        _, words = rng.choice(items)
        start = rng.randrange(len(words))
        part = words[start:start + rng.choice([5, 12, 13, 14, 30])]
        docs.append((i, rng.choices(vocabulary, k=rng.randrange(9)) + part + rng.choices(vocabulary, k=rng.randrange(9))))

    def runs(words, n):
        return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}

    want = {(d, i) for d, text in docs for i, item in items
            if runs(text, min(13, len(item))) & runs(item, min(13, len(item)))}
    got = leaks(table(spark, [(d, " ".join(w)) for d, w in docs]),
                spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and want
