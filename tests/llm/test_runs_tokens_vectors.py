"""Repeating words, token files and whitened vectors on small made-up rows, against plain versions."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendflow.llm import periodic_runs, singular_values, token_files, whitening

DOCS = "doc_id long, text string, runs string, ids string, part string"


def plain_runs(words, least):
    """Every (start, length, period), from all periods at all places."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(2 * period, least):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_words(r):
    words = r.choices("abcde"[:r.choice((1, 2, 3, 5))], k=r.choice((0, 1, 12, 40, 150)))
    for _ in range(r.randint(0, 3) if words else 0):
        at, size, period = r.randrange(len(words)), r.randint(1, 70), r.randint(1, 20)
        loop = words[at:at + period]
        words[at:at + period] = (loop * size)[:size]
    return words


@pytest.mark.parametrize("stretch", [1, 7, 1 << 18])
@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_brute_force(monkeypatch, stretch, least):
    monkeypatch.setattr(periodic_runs, "STRETCH", stretch)
    r = random.Random(stretch)
    texts = [looping_words(r) for _ in range(60)]
    for words, (runs, text) in zip(texts, periodic_runs.collapsed([" ".join(w) for w in texts], least), strict=True):
        expected = plain_runs(words, least)
        assert [tuple(run.values()) for run in runs] == sorted(expected, key=lambda run: (run[0], run[2]))
        again = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert text == " ".join(w for i, w in enumerate(words) if i not in again)


def test_a_long_text_of_one_word_is_one_run():
    (runs, text), = periodic_runs.collapsed(["ha " * 200_000])
    assert runs == [{"start": 0, "length": 200_000, "period": 1}] and text == "ha"


def test_run_report_on_odd_rows(spark):
    loop = "x y z " * 5
    rows = [(1, None), (2, ""), (3, f"say it {loop}"), (3, f"say it {loop}"), (None, "one two"), (4, loop + "and " + loop)]
    out = periodic_runs.run_report(spark.createDataFrame([(*row, "a", "b", "c") for row in rows], DOCS)).collect()
    report = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in out)
    assert report == [(0, 0, None, None, None, None), (1, 0, None, None, None, None), (2, 0, None, None, None, None),
                      (3, 1, 1, 15, 3, 5000), (3, 1, 1, 15, 3, 5000), (4, 2, 0, 15, 3, 5000)]
    assert periodic_runs.run_report(spark.createDataFrame([], DOCS)).count() == 0


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(2)
    texts = {i: " ".join(r.choices(["token", "files", "été", "0x1F", "\n"], k=r.randint(0, 400))) for i in r.sample(range(10_000), 600)}
    texts |= {-5: None, -4: "", -3: " " * 1_000_000, -2: "<|endoftext|>"}
    rows = [(i, text, "a", "b", "c") for i, text in texts.items()] + [(None, "no number", "a", "b", "c")] * 2
    path = f"{scratch}/tokens"
    token_files.write_tokens(spark.createDataFrame(rows, DOCS).repartition(7), path, page_rows=20)

    start, expected = 0, []
    for doc_id, text in sorted(((i, t) for i, t, *_ in rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    report = token_files.token_file_report(spark, path)
    assert sorted(map(tuple, report.collect()), key=lambda row: row[1]) == expected
    lengths = token_files.read_lengths(spark, path).select("doc_id", "start", "n_tokens").collect()
    assert sorted(map(tuple, lengths), key=lambda row: row[1]) == [row[:3] for row in expected]
    some = token_files.read_tokens(spark, path, -4, 5000).collect()
    assert sorted(row.doc_id for row in some) == sorted(i for i in texts if -4 <= i <= 5000)
    assert next(row.ids for row in some if row.doc_id == -2) == [50256, 0]

    for file in glob.glob(f"{path}/*.parquet"):
        columns = [pq.ParquetFile(file).metadata.row_group(0).column(i) for i in range(5)]
        assert all(c.has_column_index and c.has_offset_index for c in columns)
        assert ["RLE_DICTIONARY" in c.encodings for c in columns] == [False, False, False, True, False]
        assert "DELTA_BINARY_PACKED" in columns[0].encodings


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], DOCS), f"{scratch}/none")
    assert token_files.token_file_report(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("values", [
    np.arange(12, 0, -1.0), np.ones(12), np.repeat([4.0, 2.0, 1.0], 4), 1 + 1e-10 * np.arange(12), np.r_[3.0, 2.0, np.zeros(10)],
    10.0 ** -np.arange(12)])
def test_singular_vectors(values):
    r = np.random.default_rng(3)
    rows = np.linalg.qr(r.normal(size=(50, 12)))[0] * values @ np.linalg.qr(r.normal(size=(12, 12)))[0]
    squares, vectors = singular_values.leading(np.linalg.qr(rows, mode="r"), 5)
    expected = np.sort(values)[::-1][:5] ** 2
    assert np.allclose(squares, expected[:len(squares)], rtol=1e-9) and len(squares) == min(5, (values > 0).sum())
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-9)
    assert np.allclose(rows.T @ (rows @ vectors), vectors * squares, atol=1e-12)


def test_whitening_matches_a_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "STACKED", 2)
    r = np.random.default_rng(4)
    vectors = [[float(v) for v in row] for row in r.normal(size=(300, 6)) * (3, 1, 2, 1, 0.5, 1)]
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = list(enumerate(vectors)) + [(900, vectors[0])] * 200 + [(None, v) for v in odd]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int").repartition(9)
    out = whitening.whiten(table).toPandas()
    assert len(out) == 4 * 500 and (out.n == 300).all() and out.identity_error.max() < 1e-9

    x = np.floor(256 * np.array(vectors))
    share, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    share, directions = share[::-1], directions[:, ::-1]
    plain = (x - x.mean(axis=0)) @ directions[:, :4] / np.sqrt(share[:4])
    own = out[out.vec_id < 300].sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(own.whitened.to_numpy().reshape(-1, 4)), np.abs(plain), atol=1e-9)
    assert np.allclose(own.explained[:4], share[:4] / share.sum())
    assert own.deviation.tolist()[::4] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


def test_vectors_that_do_not_vary_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
