"""Token records, token alignment and whitening against brute force and the tokenizer libraries.

All texts and vectors below are made up for the tests.
"""

import hashlib
import os
import random
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fusewatch.llm import alignment, bytewords, pieces, records, whitening

SPACES = [chr(c) for c in (9, 10, 11, 13, 0x1C, 0x1F, 0x20, 0x20, 0x20, 0x85, 0xA0, 0x2009, 0x2028, 0x3000)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bytewords.MODEL))


def _texts():
    draw = random.Random(3)
    signs = SPACES + list("abé漢🙂½'!.,s▁\0") + ["'s", "don't", "<|endoftext|>", "</s>", "word", "der"]
    return ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(300)] + [
        None, "", " ", "one", "one", "x " * 4000, " " * 5000, "漢" * 3000, "ab" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i - 40, t, i) for i, t in enumerate(_texts())] + [(None, "no id", 0), (20, "a repeated id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, pairs long").repartition(5).cache()


@pytest.mark.parametrize("plain", [False, True])
def test_words_side_by_side_give_the_ids_of_the_text(library, monkeypatch, plain):
    monkeypatch.setattr(bytewords, "REMEMBERED", 50)
    texts = [t or "" for t in _texts()]
    encoder = bytewords.WordEncoder(bytewords.model_file(), plain)
    found = [x for k in range(0, len(texts), 20) for x in encoder.encode(texts[k:k + 20])]
    library.encode_special_tokens = plain
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in found] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_checksums_are_crc32c():
    def plain(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        crc ^= 0xFFFFFFFF
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF

    draw = random.Random(1)
    parts = [b"123456789"] + [draw.randbytes(n) for n in (4, 5, 511, 512, 513, 1024, 3000)]
    assert records.masked_checksums(parts).tolist() == [plain(p) for p in parts]
    assert (((plain(parts[0]) - 0xA282EAD8) & 0xFFFFFFFF) << 15 | ((plain(parts[0]) - 0xA282EAD8) & 0xFFFFFFFF) >> 17) \
        & 0xFFFFFFFF == 0xE3069283


def test_sequences_are_read_back_in_any_order(spark, scratch, docs, library, monkeypatch):
    library.encode_special_tokens = False
    path = os.path.join(scratch, uuid.uuid4().hex)
    records.write_sequences(docs, path)
    index = records.read_index(spark, path)
    got = records.read_sequences(path, index.orderBy(F.rand(1))).collect()
    want = sorted((-10 ** 9 if r.doc_id is None else r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [2])
                  for r in docs.collect())
    assert sorted((-10 ** 9 if r.doc_id is None else r.doc_id, r.ids) for r in got) == want
    ordered = sorted(got, key=lambda r: r.start)
    assert [r.doc_id for r in ordered] == sorted((r.doc_id for r in got), key=lambda k: (k is not None, k))
    assert [r.start for r in ordered] == np.cumsum([0] + [len(r.ids) for r in ordered])[:-1].tolist()


def test_damaged_sequences_are_reported(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    records.write_sequences(spark.createDataFrame([(1, "made-up text")], "doc_id long, text string"), path)
    name = records.read_index(spark, path).first().file
    with open(f"{path}/data/{name}", "r+b") as f:
        f.seek(25)
        f.write(b"\xff")  # corrupted on purpose
    with pytest.raises(Exception, match="damaged"):
        records.read_sequences(path, records.read_index(spark, path)).collect()


def _write_tables(spark, scratch, **tables):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stored_sequences_digests(spark, scratch, docs, library):
    library.encode_special_tokens = False
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    at, want = 0, {}
    for r in sorted(rows.collect(), key=lambda r: r.doc_id):
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        want[r.doc_id], at = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), at + len(ids)
    got = records.stored_sequences(spark, _write_tables(spark, scratch, documents=rows)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    empty = _write_tables(spark, scratch, documents=docs.limit(0))
    assert records.stored_sequences(spark, empty).count() == alignment.token_alignment(spark, empty).count() == 0


def test_alignment_matches_brute_force(spark, scratch, docs, library, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", 20)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = alignment._tokens(bytewords.model_file(), bytewords.model_file(name="piece_bpe_32k.model"))
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    groups, counts = {}, Counter()
    for r in rows.collect():
        whole = (" " + (r.text or "")).encode()
        a = library.encode(" " + r.text, add_special_tokens=False).ids if r.text else []
        b = pieces.encode(r.text) if r.text else []
        parts = [[], []]
        for side, (ids, table) in enumerate(((a, tokens.a_bytes), (b, tokens.b_bytes))):
            end = 0
            for i in ids:
                end += len(table[i])
                parts[side].append((end, i))
        if any(b"".join(t[i] for i in ids) != whole for ids, t in ((a, tokens.a_bytes), (b, tokens.b_bytes))):
            parts = [[], []]
        cuts = sorted({e for e, _ in parts[0]} & {e for e, _ in parts[1]})
        found, k = [], [0, 0]
        for high in cuts:
            group = []
            for side, tokens_of in enumerate(parts):
                begin = k[side]
                while k[side] < len(tokens_of) and tokens_of[k[side]][0] <= high:
                    k[side] += 1
                group.append([i for _, i in tokens_of[begin:k[side]]])
            found.append(group)
        links = Counter()
        for x, y in found:
            for p, m in Counter(x).items():
                for q, n in Counter(y).items():
                    links[p, q] += m * n
        groups[r.doc_id] = (found, links)
        counts.update(links.keys())
    best = Counter()
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    want = {}
    for i, (found, links) in groups.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        want[i] = (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), sum(links.values()),
                   sum(m for p, m in links.items() if counts[p] == best[p[0]]), sum(m * counts[p] for p, m in links.items()),
                   hashlib.sha256(text.encode()).hexdigest() if found else "")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_alignment(
        spark, _write_tables(spark, scratch, documents=rows)).collect()}
    assert got == want and sum(not w[0] for w in want.values()) > 5


@pytest.mark.parametrize("remembered", [1, 3000, 10 ** 6])
def test_units_seen_before_are_aligned_from_memory(monkeypatch, remembered):
    monkeypatch.setattr(alignment, "REMEMBERED", remembered)
    tokens = alignment._tokens(bytewords.model_file(), bytewords.model_file(name="piece_bpe_32k.model"))
    texts = _texts() + ["some words, and more words.\r\n  Then a line", "and words. Then some more, a line"]

    def rows(aligner, some):
        return list(zip(*[column.to_pylist() for column in aligner.align(some)]))

    whole = [rows(alignment.Aligner(tokens), [t])[0] for t in texts]
    aligner = alignment.Aligner(tokens)
    assert [r for _ in range(2) for k in range(0, len(texts), 20) for r in rows(aligner, texts[k:k + 20])] == whole * 2
    if remembered == 10 ** 6:
        monkeypatch.setattr(tokens, "encode", None)  # Nothing is encoded again.
        assert rows(aligner, texts[::-1]) == whole[::-1]


def test_whitening_matches_numpy(spark, scratch):
    draw = np.random.default_rng(4)
    made = (draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20)) * np.geomspace(5, 0.05, 20)).astype(np.float32)
    made[:, 3] = made[:, 4]  # one direction without variance
    rows = [(i, [float(c) for c in v], "a clashing name") for i, v in enumerate(made[[*range(300), *[7] * 100]])]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0]]
    df = spark.createDataFrame(rows + [(1000 + i, v, "") for i, v in enumerate(odd)], "vec_id long, embedding array<float>, whitened string")
    got = whitening.whitened_embeddings(spark, _write_tables(spark, scratch, embeddings=df.repartition(4))).collect()
    x = np.floor(64 * made.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov((distinct - sums / n).T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    found = np.zeros((400, 16))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        own = r.vec_id if r.vec_id < 300 else 7
        assert r.n == n and r.deviation == ((n * x[own] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert abs(r.explained * np.cov(distinct.T, bias=True).trace() / values[r.component - 1] - 1) < 1e-6
    assert len(got) == 400 * 16
    sides = np.sign((found[:300] * expected).sum(0))
    assert np.abs(found[:300] * sides - expected).max() < 1e-6 and (found[300:] == found[7]).all()


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]], 0), ([[0.0, 1.0], [1.0, 1.0]], 1), ([[3e38, -3e38], [1.0, 2.0]], 1)])
def test_whitening_of_few_or_extreme_vectors(spark, scratch, vectors, components):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = whitening.whitened_embeddings(spark, _write_tables(spark, scratch, embeddings=df)).collect()
    assert len(got) == len(vectors) * components
    assert all(abs(abs(r.whitened) - 1) < 1e-6 and r.identity_error < 1e-4 for r in got)


def test_new_words_are_encoded_by_the_library_in_one_call():
    encoder = pieces.Encoder(bytewords.model_file(name=pieces.MODEL))
    plain = ["Plain words, and more words!", "two\nlines of  text", "\u2581marked \u65e5\u672c\n\u8a9e <s> x\ty", " 12.5% "]
    odd = ["", " ", "\n", "a\n\nb \n", "\x00\n \n\u2581"]
    encoder.learn(plain + odd)
    learned = [encoder.packed(t) for t in odd]
    encoder.split = None  # No word of the others is searched by itself.
    learned = [encoder.packed(t) for t in plain] + learned
    for text, ids in zip(plain + odd, learned):
        assert np.frombuffer(ids, "<i4").tolist() == encoder.library.encode(text, out_type=int, add_eos=True)
