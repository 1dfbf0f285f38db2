"""Text operators against plain Python versions, on random texts full of awkward characters.

All credentials, addresses, numbers and insults are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from spendflow.llm import contamination, packing, page_blocks, personal_data, secret_scan, toxicity

SCHEMA = "doc_id long, text string"
PARTS = ["password", "TOKEN", "api_key", "apikey", "'", '"', " ", " ", "=", ":", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "a.b-c/d+e",
         "xyzxyzxyzxyz", "\n", "é", "0", "10.0.0.1", "127.0.0.1", "256.1.1.1", "1.2.3.4.5", "00.1.02.255", "me@x.example", "@", ".", "a@b", "-",
         "4111 1111 1111 1111", "4111111111111112", "+1 (212) 555-0100", "+", "(", ")", "5500-0000-0000-0004", "%", "_"]


def random_texts(n=300):
    r = random.Random(9)
    return ["".join(r.choices(PARTS, k=r.randint(0, 30))) for _ in range(n)]


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_strong_secrets(spark):
    def plain(text):
        assign = re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        found = [("assign", *m.span()) for m in assign if len(m[1]) >= 12]
        found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        return digest(sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0]))))

    texts = random_texts()
    out = secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: r.base_sha256 for r in out} == {i: plain(t) for i, t in enumerate(texts)}


def test_strict_personal_data(spark):
    def plain(text):
        def digits(m):
            return re.sub("[^0-9]", "", m[0])
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        return digest(found)

    texts = random_texts()
    out = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: r.base_sha256 for r in out} == {i: plain(t) for i, t in enumerate(texts)}


def test_masking_thousands_of_secrets(spark):
    text = "é " + " ".join(f"{i:020x}" for i in range(20_000)) + " end"
    row, = secret_scan.mask_secrets(spark.createDataFrame([(1, text)], SCHEMA)).collect()
    assert row.text == "é " + " ".join(["*" * 20] * 20_000) + " end"


def test_row_numbers_leave_columns_alone(spark):
    source = spark.createDataFrame([(1, "token=abcdefghijkl", "mine")], "doc_id long, text string, Row string")
    assert [tuple(r) for r in secret_scan.mask_secrets(source).collect()] == [(1, "*" * 18, "mine")]


def test_passages_of_the_benchmark(spark):
    r = random.Random(3)
    items = [(i, " ".join(r.choices("abc", k=r.choice((0, 2, 13, 30))))) for i in range(12)]
    texts = [" ".join(r.choices("abcdefgh", k=r.randint(0, 40))) + "; " + r.choice(items)[1].upper() for _ in range(60)]

    def plain(text):
        words = re.findall("[a-z]+", text.lower())
        hit, found = set(), set()
        for item, question in items:
            asked = question.split()
            size = min(13, len(asked))
            windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        return len(words), len(hit), sorted(found)

    out = contamination.contamination(spark.createDataFrame(list(enumerate(texts)), SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in out.collect()} == {i: plain(t) for i, t in enumerate(texts)}


def test_sequences_are_nearly_full(spark):
    r = random.Random(4)
    rows = packing.pack(spark.createDataFrame([(i, "word " * r.randint(1, 900)) for i in range(600)], SCHEMA)).toPandas()
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / 2048 + 1


@pytest.mark.parametrize("html", ["<p class=it's>one<p>two", "<!-->one<p>two", "<p>one<!-- x --!><p>two", "<p title='a>b'>one</p>two"])
def test_slips_in_markup_lose_no_text(html):
    assert [b.text for b in page_blocks.blocks(html)] == ["one", "two"]


def test_toxicity_of_long_and_unspaced_texts():
    r = random.Random(5)

    def clean(n):
        return ". ".join(" ".join("".join(r.choices("aeiourst", k=5)) for _ in range(12)) for _ in range(n))

    toxic = [i % 3 == 0 for i in range(300)]
    texts = [clean(5) + (". you grobnik" if t else "") + (". 你真是坏人啊" if t else ". 你今天很好啊") for t in toxic]
    model = toxicity.train(texts, np.array(toxic, dtype=int))
    assert model.score(clean(20_000))[0] < 0.1
    assert model.score("今天我要说你真是坏人啊没有别的")[0] > 0.7 > 0.3 > model.score("今天我要说你今天很好啊没有别的")[0]
    run = "x" * 37 + "grobnik" * 9
    assert toxicity.words_in(run) != toxicity.words_in(run[:50] + "b" + run[51:])
