"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from revmine.llm import byte_bpe, licences, packing, token_shards, toxicity, url_filter
from revmine.llm.components import components
from revmine.llm.exact_dedup import exact_duplicates
from revmine.llm.ngram_jaccard import similar_documents
from revmine.llm.suffix_dedup import without_repeats
from revmine.llm.vocabulary import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score double"
ODD = [None, "", " ", "  \n", "a", "A", "a", "Ünï　cödé don't stop.\r\n\n  end ", "x" * 5000, "it's 42 $$$ \x1c ok", "日本語 text", "a"]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    words = ["".join(chance.choice("abcdeé") for _ in range(chance.randrange(1, 7))) for _ in range(400)]
    base = [" ".join(chance.choice(words) for _ in range(chance.randrange(5, 160))) for _ in range(60)]
    out = list(ODD) + base
    for _ in range(60):
        copy = chance.choice(base).split(" ")
        for _ in range(chance.randrange(0, 3)):
            copy[chance.randrange(len(copy))] = chance.choice(words)
        out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like those that operators use inside come along."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 0.5) for i, t in enumerate(texts)], SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, texts, empty):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    for keep, best in (("smallest", min), ("largest", max)):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, keep=keep).collect()}
        want = {i: (best(g), len(g), best(g) == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
        assert got == want
    twice = exact_duplicates(docs.union(docs)).groupBy("kept").count().collect()
    assert {r["kept"]: r["count"] for r in twice} == {True: len(groups), False: 2 * len(texts) - len(groups)}
    assert exact_duplicates(empty).count() == 0


def test_exact_duplicates_of_a_hot_text(spark):
    """Half of all rows share one text, and all texts share their start."""
    head = "the same start of every text, longer than a sort key "
    docs = spark.range(3000).select(F.when(F.col("id") % 5 != 4, F.col("id")).alias("doc_id"), F.concat(F.lit(head), F.when(F.col("id") % 2 == 0, "").otherwise((F.col("id") % 700).cast("string"))).alias("text"))
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.text, []).append(r.doc_id)
    for keep, best in (("smallest", min), ("largest", max)):
        got = exact_duplicates(docs, keep=keep).collect()
        assert len(got) == 3000 and sum(r.kept for r in got) == len(groups)
        want = {hashlib.sha256(t.encode()).hexdigest(): (best((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
        assert {(r.text_sha256, r.keep_id, r.group_size) for r in got} == {(t, *x) for t, x in want.items()}
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_components(spark):
    chance = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(chance.randrange(100, 200), chance.randrange(100, 200)) for _ in range(60)] + [(300, i) for i in range(301, 340)]
    top = {x: x for link in links for x in link}
    for _ in top:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: t for x, t in top.items() if any(x in link and link[0] != link[1] for link in links)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, empty, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    top = list(range(len(sets)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            top[i] = top[j] = min(top[i], top[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert got == {i: (len(s), top[i]) for i, s in enumerate(sets)}
    assert similar_documents(empty, words, percent).count() == 0


def test_without_repeats(docs, texts, empty):
    for length in (100, 200):
        places = {}
        for i, t in enumerate(texts):
            data = (t or "").encode()
            for p in range(len(data) - length + 1):
                places.setdefault(data[p : p + length], []).append((i, p))
        gone = {i: set() for i in range(len(texts))}
        for found in places.values():
            for i, p in found if len(found) > 1 else []:
                gone[i].update(range(p, p + length))
        want = {i: bytes(b for k, b in enumerate((t or "").encode()) if k not in gone[i]) for i, t in enumerate(texts)}
        rows = without_repeats(docs, length).collect()
        assert {r.doc_id: bytes(r.kept) for r in rows} == want
        assert all(r.n_removed == len(gone[r.doc_id]) and r.n_spans == sum(k - 1 not in gone[r.doc_id] for k in gone[r.doc_id]) for r in rows)
    assert without_repeats(empty).count() == 0


def test_repeats_in_texts_with_equal_checksums(spark):
    """Texts without an id, or with the same one, stay apart though their CRC32 agree."""
    passage = "".join(random.Random(8).choices("abcdefgh ", k=300))
    short, long = passage + "|", "0" * 150 + passage + "-" * 150
    ends = [hashlib.sha256(str(i).encode()).hexdigest()[:12] for i in range(300_000)]
    sums = {zlib.crc32(end.encode(), zlib.crc32(short.encode())): end for end in ends}
    one, other = next((sums[c], end) for end in ends if (c := zlib.crc32(end.encode(), zlib.crc32(long.encode()))) in sums)
    for id in (None, 7):
        rows = without_repeats(spark.createDataFrame([(id, short + one), (id, long + other)], "doc_id long, text string")).collect()
        assert {(r.doc_id, bytes(r.kept).decode()) for r in rows} == {(id, "|" + one), (id, "0" * 150 + "-" * 150 + other)}


def test_byte_bpe_is_exact(docs, texts, empty):
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert sorted(map(tuple, byte_bpe.round_trip(docs, ranks).collect())) == sorted(map(tuple, rows))
    assert byte_bpe.encode_texts(empty, ranks).count() == 0
    merges = byte_bpe.Merges(table)
    grown = byte_bpe.PrefixEncoder(merges, b"inter")
    grown.append(b"nationalisation")
    grown.edit(5, 13, b"polat")
    assert grown.ids() == byte_bpe.PrefixEncoder(merges, b"interpolatisation").ids()
    assert grown.ids(5) == byte_bpe.PrefixEncoder(merges, b"inter").ids()


def library_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_token_shards(spark, docs, texts, empty, tmp_path):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        config = f.read()
    token_shards.write_token_shards(docs, str(tmp_path / "a"), config, end=2)
    want, before = library_ids("byte_bpe_50k.json", texts), 0
    for r in token_shards.read_token_shards(spark, str(tmp_path / "a")).orderBy("key").collect():
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (before, want[r.key])
        before += len(want[r.key])
    found = token_shards.find_documents(spark, str(tmp_path / "a"), [3, 50, 10**9])
    assert {k: v.tolist() for k, v in found.items()} == {k: want[k] for k in (3, 50)}
    token_shards.write_token_shards(empty, str(tmp_path / "b"), config, end=2)
    assert token_shards.read_token_shards(spark, str(tmp_path / "b")).count() == 0


def test_minimal_hash_is_a_bijection():
    keys = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 5000))
    assert sorted(token_shards.MinimalHash.build(keys)(keys).tolist()) == list(range(len(keys)))


def test_packing(docs, texts, empty):
    want = library_ids("word_bpe_49k.json", texts)
    rows = packing.packed_pieces(docs.union(docs.limit(5))).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(np.array(want[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    ends = {i: len(ids) for i, ids in want.items()}
    for groups, total in ((pieces, ends), (sequences, None)):
        for k, parts in groups.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at == total[k] if total else at <= packing.CAPACITY
    assert set(pieces) == set(want)
    assert packing.packed_pieces(empty).count() == 0


def test_url_verdicts(spark):
    urls = ["https://WWW.a.com/x/1?q#f", "http://a.com", "ftp://b.a.com/x/y", None, "no scheme", "https://c.org/bad/9", "https://c.org/good/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"https://h{i}.org/{'bad' if i % 2 else 'good'}/{i}", i % 2) for i in range(200)], "url string, blocked int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, [("allow", "a.com/"), ("block", "b.a.com/x/")], labelled).collect()}
    assert got[0] == ("www.a.com", "/x/1", "a.com/", "allow")
    assert got[1][:3] == ("a.com", "", None)
    assert got[2] == ("b.a.com", "/x/y", "b.a.com/x/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert (got[5][3], got[6][3]) == ("block", "allow")
    assert url_filter.judge_urls(pages.limit(0), [], labelled.limit(0)).count() == 0


def test_licences(spark, empty):
    whole = "Copyright (c) 2020 Someone\n\n" + licences.MIT.replace("sublicense", "sub-license").upper()
    rows = [(1, whole), (2, "A story.\nreleased under the MIT licence\nEnd."), (3, "nothing"), (4, None), (2, "again")]
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    got = {r.doc_id: (r.licences, r.whole_text) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert got == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False)}
    assert licences.scan_licences(empty, known).count() == 0


def test_whole_licences(spark):
    texts = dict(licences.known_licences())
    isc = licences.ISC.replace("provided that the above copyright notice", "provided that the above\ncopyright notice")
    bsd = "Copyright 2020, Someone\nAll rights reserved.\n\n" + re.sub(r"(?m)^\d\. ", "* ", texts["BSD-3-Clause"]).replace("of the copyright holder nor", "of Some Company nor")
    gpl = texts["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")
    apache = " ".join(texts["Apache-2.0"].partition("END OF TERMS")[0].split())
    want = {"ISC": isc, "BSD-3-Clause": bsd, "GPL-2.0-only": gpl, "Apache-2.0": apache, "MPL-2.0": texts["MPL-2.0"], "GPL-3.0-only": texts["GPL-3.0-only"]}
    known = spark.createDataFrame(licences.known_licences(), "licence string, text string")
    got = licences.scan_licences(spark.createDataFrame(list(want.items()), "doc_id string, text string"), known).collect()
    assert {r.doc_id: (r.licences, r.whole_text) for r in got} == {x: ([x], True) for x in want}


def test_toxicity_on_held_out_rows(spark, empty):
    """Made-up texts; insults are the sign of the toxic ones."""
    chance = random.Random(4)
    words = ["".join(chance.choice("abcdefg") for _ in range(4)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = [chance.choice(words) for _ in range(30)]
        if toxic := i % 5 == 0:
            text[3] = chance.choice(["zorkling", "zorkish", "zorky", "idiot"])
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    right = [r.predicted == rows[r.doc_id][2] for r in scored.collect() if r.doc_id >= 400]
    assert sum(right) >= 0.95 * len(right)
    assert toxicity.toxicity(empty, table.select("doc_id", "toxic").limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, docs, texts, tmp_path):
    folder = str(tmp_path / "tables")
    chance = random.Random(9)
    clean = [" ".join("".join(chance.choice("klmnop") for _ in range(5)) for _ in range(40)) for _ in range(20)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate([*clean, clean[0], clean[1] + " end", "you idiot scum " + clean[2][:50]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(20))
