"""Filter audits, personal data and vector codes against brute force, on small tables built here.

All texts, addresses, numbers and vectors are made up for these tests.
"""

from __future__ import annotations

import random
import time
from fractions import Fraction
from itertools import permutations
from math import factorial

import numpy as np

from stratus.llm.filter_audit import shapley_weights
from stratus.llm.personal_data import personal_spans, scan_personal_data
from stratus.llm.queries import filter_interactions, personal_data_spans, vector_codes
from stratus.llm.vector_codes import PartCodes, codebook_digest, compress_vectors
from tests.llm import brute_force

DOCUMENTS = "doc_id long, text string, lang string, digest string, part string"


def test_shapley_weights_are_the_mean_over_all_orders():
    for n in (1, 2, 3, 5):
        expected = [[Fraction(0)] * 2**n for _ in range(n)]
        for order in permutations(range(n)):
            before = 0
            for i in order:
                expected[i][before] -= Fraction(1, factorial(n))
                before |= 1 << i
                expected[i][before] += Fraction(1, factorial(n))
        # The empty coalition removes nothing, so its weight does not matter.
        assert [row[1:] for row in shapley_weights(n)] == [row[1:] for row in expected]


def test_filter_steps(spark, scratch_dir):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    docs = [(0, None, "en"), (1, "", None), (2, "", ""), (3, " \n", "de")]
    for i in range(4, 120):
        text = " ".join(rng.choices(words[: rng.choice([60, 400])], k=rng.choice([20, 99, 100, 180])))
        text = rng.choice([text, text.upper(), text + " #", text.title()])
        docs.append((i, rng.choice([text, docs[rng.randrange(len(docs))][1]]), rng.choice(["en", "en", "de", None])))
    rng.shuffle(docs)
    good, toxic = set(range(0, 80, 3)), set(range(0, 80, 7))
    labels = [(i, int(i in good), int(i in toxic)) for i in range(80)] + [(81, None, 1), (82, 1, None), (900, 1, 1)]
    toxic.add(81), good.add(82)
    spark.createDataFrame([(*d, "x", "y") for d in docs], DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(spark, scratch_dir).collect()}
    assert rows == brute_force.filter_steps(docs, "ABCDE", good, toxic)


def test_repeated_and_null_ids_and_empty_tables_in_the_audit(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = [(5, "a", "en", "", ""), (5, "a", "en", "", ""), (None, "a", "en", "", ""), (None, "b", "en", "", ""), (None, "b", "en", "", "")]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = filter_interactions(spark, scratch_dir).where("filter_order = 'EABCD' AND step = 1").first()
    # Only the row without an id is a later copy: the others have no smaller id beside them.
    assert (found.removed, found.kept) == (1, 4)
    spark.createDataFrame([], DOCUMENTS).write.mode("overwrite").parquet(f"{scratch_dir}/documents.parquet")
    assert filter_interactions(spark, scratch_dir).isEmpty()


def test_personal_data_equals_the_patterns():
    rng = random.Random(3)
    pieces = ["a.b+c@mail.example.com", "@", "x@y", "é@ü.de", ".", "-", " ", "+", "+1 (132) 555-1352", "1.2.3.4", "300.1.1.1", "10.0.0.1.7", "4929348385146306"]
    pieces += ["4929 3483 8514 6306", "12", "5", "(", "\n", "word", "a@b.c-d.e@f.g", "0" * 5000 + ".1.1.1", "1" * 30, "😀", "٣"]
    for _ in range(6000):
        text = "".join(rng.choice(pieces[:-4] if rng.random() < 0.95 else pieces) for _ in range(rng.randrange(14)))
        spans = [(kind, a, b) for a, b, kind in personal_spans(text) if kind in ("email", "ip", "card", "phone")]
        assert spans == brute_force.base_personal_data(text), text


def test_accounts_and_logins_and_masks(spark):
    texts = {
        1: "Pay DE89 3704 0044 0532 0130 00 NOW, not DE88370400440532013000 or GB82WEST12345698765432.",
        2: "Account no. 12-34567, discount: 123456, account of 99999, passport: X1234567",
        3: "ftp://ann:secret@files.example.org/x and http://example.org/a@b",
        4: None,
        5: "",
        6: "nothing here",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "a@b.org", "x"), (6, "a@b.org", "x")], "doc_id long, text string, spans string")
    rows = scan_personal_data(docs).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows[:6]}
    assert found[1] == [("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432")]
    assert found[2] == [("account", "12-34567"), ("account", "X1234567")]
    assert found[3] == [("login", "ann:secret"), ("email", "secret@files.example.org")]
    assert found[4] == found[5] == found[6] == [] and rows[3].masked is None
    assert rows[2].masked == "ftp://[LOGIN]/x and http://example.org/a@b"
    assert [(r.doc_id, r.masked) for r in rows[6:]] == [(None, "[EMAIL]"), (6, "[EMAIL]")]
    assert scan_personal_data(docs.limit(0)).isEmpty()


def test_time_for_long_texts_grows_with_their_length():
    start = time.perf_counter()
    for piece in ("1.", "a@", "1 ", "+1(", "A1", "account ", "://a:", "DE12 ABCD "):
        personal_spans(piece * 200_000 + "!")
    # A search that starts anew at each anchor would take hours.
    assert time.perf_counter() - start < 60


def test_personal_data_digests(spark, scratch_dir):
    import hashlib

    docs = [(1, "é a@b.org +1 (132) 555-1352 x 1.2.3.4", "", "", ""), (2, None, "", "", "")]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    one, two = personal_data_spans(spark, scratch_dir).orderBy("doc_id").collect()
    spans = "email:2:9,phone:10:27,ip:30:37"
    assert tuple(one) == (1, 1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_vector_codes(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[rng.integers(12)] + rng.normal(scale=0.2, size=8)).tolist() for _ in range(300)]
    vectors[20:40] = [vectors[7]] * 20
    rows = [(i, v, i % 3, [0]) for i, v in enumerate(vectors)]
    odd = [(-9, None, 1, [0]), (-8, [0.5] * 7 + [None], 1, [0]), (-7, [0.5] * 7 + [float("nan")], 1, [0]), (-6, [0.5] * 7 + [float("-inf")], 1, [0]), (400, [], 1, [0]), (401, [1.0], 1, [0])]
    table = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<double>, label int, codes array<int>")
    for entries in (1, 5, 400):
        coded, books = compress_vectors(table, parts=4, entries=entries, rounds=3)
        expected, plain = brute_force.vector_codes([(i, v) for i, v, *_ in rows], 4, entries, 3)
        assert [(r.codes, r.error) for r in coded.orderBy("vec_id").collect()] == expected
        assert [b.tolist() for b in books] == plain
    assert compress_vectors(table.limit(0))[0].isEmpty()


def test_large_components_and_null_ids(spark):
    rows = [(None, [1e5, -1e5], None), (3, [1e5, 1e5], 1), (3, [-1e5, 2.0], 1), (4, [1e9, 0.0], 2)]
    coded, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=2, entries=2, rounds=1)
    expected, plain = brute_force.vector_codes([(3, [-1e5, 2.0]), (3, [1e5, 1e5]), (None, [1e5, -1e5])], 2, 2, 1)
    assert sorted((r.codes, r.error) for r in coded.collect()) == sorted(expected) and [b.tolist() for b in books] == plain


def test_bounds_spare_most_searches():
    rng = np.random.default_rng(4)
    centres = rng.integers(-5000, 5000, (20, 4))
    points = centres[rng.integers(20, size=2000)] + rng.integers(-50, 50, (2000, 4))
    part, history = PartCodes.unknown(2000), [centres]
    assert part.assign(points, history) == 2000
    for turn in (30, -30, 30):
        history.append(history[-1] + turn)
        assert part.assign(points, history) < 20
        assert (part.code == ((points[:, None] - history[-1]) ** 2).sum(2).argmin(1)).all()


def test_vector_query(spark, scratch_dir):
    rows = [(i, [float(i % 7), 0.25, -0.1, i / 9], [None, 0, 1][i % 3]) for i in range(40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = vector_codes(spark, scratch_dir).orderBy("vec_id").collect()
    coded, books = compress_vectors(spark.read.parquet(f"{scratch_dir}/embeddings.parquet"))
    expected = {r.vec_id: r for r in coded.collect()}
    for r in found:
        assert r.code == bytes(expected[r.vec_id].codes).hex() and r.error == expected[r.vec_id].error
        assert r.label_error == sum(x.error for x in expected.values() if x.label == expected[r.vec_id].label)
        assert r.codebooks_sha256 == codebook_digest(books)
    assert len(found) == 40
