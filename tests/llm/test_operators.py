"""Corpus operators against brute force, round trips and held-out samples, on small tables built here.

All texts, URLs, pages and credentials are made up for these tests.
"""

from __future__ import annotations

import gc
import glob
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import tokens
from stratus.llm.decontamination import find_passages
from stratus.llm.fm_index import FMIndex
from stratus.llm.html_text import extract_text, main_text
from stratus.llm.near_dedup import near_duplicates
from stratus.llm.packing import LENGTHS, pack_documents, pack_sizes
from stratus.llm.quality import quality_report
from stratus.llm.queries import secret_spans
from stratus.llm.secrets import MarkovModels, scan_secrets, scan_text, train_models
from stratus.llm.sharding import communication_matrix, hypergeometric, shard_rows
from stratus.llm.side_files import freed_shuffles, local_copy, stored
from stratus.llm.string_samples import labelled_samples
from stratus.llm.substring_dedup import remove_repeats
from stratus.llm.token_files import token_checksums, write_tokens
from stratus.llm.tokens import WordTokens
from stratus.llm.url_filter import filter_urls
from stratus.llm.word_model import MANY, numbered_words, score_words, train_words
from tests.llm import brute_force

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, id string, start string, shard string"


def corpus(seed=3):
    """Texts with copies, near copies, shared passages, repeats, odd white space, and none at all."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n\t", "one", "One", "a b", "x " * 90, "x " * 90, " ", "A,b;c " * 3]
    passage = rng.choices(vocabulary, k=60)
    for i in range(50):
        words = rng.choices(vocabulary, k=rng.randint(1, 150))
        if i % 5 == 0:
            words[len(words) // 2 : len(words) // 2] = passage[i % 20 :]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
        if i % 4 == 0:
            texts.append(texts[-1])
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper())
    rng.shuffle(texts)
    return list(enumerate(texts))


def table(spark, docs):
    return spark.createDataFrame([(d, t, ["en", None][d % 2], "x", None, "y") for d, t in docs], SCHEMA)


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1?x#y", "https://example.net/de", "http://b.org/fr/", "http://net", "no url", None, "://x.org/fr", "http://notexample.net/en/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame([("net/", "block"), ("Example.net/en/", "allow"), ("org/fr/", "block"), ("org/fr/", "allow"), (None, "block")], "rule string, verdict string")
    expected = [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("b.org", "/fr/", "org/fr/", "block"),
        ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("x.org", "/fr", None, "allow"), ("notexample.net", "/en/", "net/", "block"),
    ]
    for index_rules in (100, 1):
        rows = filter_urls(pages, rules, index_rules=index_rules).orderBy("page_id").collect()
        assert [tuple(r)[1:] for r in rows] == expected


def test_hosts_of_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 100_000 + "example.net/x")], "page_id long, url string")
    rules = spark.createDataFrame([("example.net/", "block")], "rule string, verdict string")
    assert filter_urls(pages, rules).first().rule == "example.net/"
    assert filter_urls(pages.limit(0), rules).isEmpty()


def test_passages(spark):
    docs = corpus()
    texts = [t for _, t in docs if t and len(t.split()) > 30]
    items = [("a", " ".join(texts[0].split()[5:30])), ("b", "a b"), ("b", texts[1]), (None, texts[2]), ("c", None), ("d", ""), ("e", "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = find_passages(table(spark, docs), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows] == brute_force.leaks(docs, items)
    assert all((r.cleaned is None) == (r.n_hit == 0) for r in rows)
    assert find_passages(table(spark, docs), benchmark.limit(0)).where("n_hit > 0").isEmpty()
    # A benchmark that is searched in several passes gives the same rows.
    assert find_passages(table(spark, docs), benchmark, block_bytes=60).orderBy("doc_id").collect() == rows


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    codes = np.concatenate([rng.integers(1, 4, 500), np.full(40, 2)])
    patterns = np.array([[0, 1, 2], [2, 2, 2], [0, 0, 3], [9, 9, 9]])
    lengths = np.array([2, 3, 1, 3])
    found = set(zip(*(x.tolist() for x in FMIndex(codes).search(patterns, lengths))))
    assert found == {(p, i) for p in range(4) for i in range(len(codes)) if codes[i : i + lengths[p]].tolist() == patterns[p, 3 - lengths[p] :].tolist()}


@pytest.mark.parametrize("width", [3, 20])
def test_repeats(spark, width):
    docs = corpus()
    rows = remove_repeats(table(spark, docs), width).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.text.split()) for r in rows] == [(d, n, " ".join(k).split()) for d, n, k in brute_force.without_repeats(docs, width)]


@pytest.mark.parametrize("block", [2000, 3])
def test_near_duplicates(spark, block):
    docs = corpus()
    rows = near_duplicates(table(spark, docs), 3, 85, block=block).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == brute_force.near_duplicate_groups(docs, 3, 85)
    assert near_duplicates(table(spark, []), 3, 85).isEmpty()


def test_secret_models_on_held_out_strings(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secrets = ["".join(rng.choices(letters, k=32)) for _ in range(400)]
    parts = "get set user name value table column index read write file open close 2 3 64 utf8 Record Reader Buffer".split()
    ordinary = ["_".join(rng.choices(parts, k=6)) + "_v2" for _ in range(400)]
    samples = [(s, True) for s in secrets[:300]] + [(s, False) for s in ordinary[:300]] + [(None, True), ("x", None)]
    models = train_models(spark.createDataFrame(samples, "sample string, secret boolean"))
    docs = [(i, f"é see {s} here") for i, s in enumerate(secrets[300:] + ordinary[300:])] + [(999, None), (1000, "token = abcdefgh1")]
    rows = {r.doc_id: r for r in scan_secrets(table(spark, docs), models).collect()}
    assert sum(bool(rows[i].spans) for i in range(100)) >= 95
    assert sum(bool(rows[i].spans) for i in range(100, 200)) <= 2
    assert (rows[999].spans, rows[999].redacted) == ([], None)
    assert [tuple(s) for s in rows[1000].spans] == [(0, 17, "assign")] and rows[1000].redacted == "[SECRET]"


def test_planted_keys_are_found_however_often_they_occur(spark, scratch_dir):
    rng = random.Random(8)
    # Made-up keys: one in many copies, and many that occur once.
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32)) for _ in range(200)]
    docs = [(i, f"see {k} here") for i, k in enumerate(keys + keys[:1] * 100)]
    docs += [(1000, "an internationalization_of_2_names and Donaudampfschifffahrtsgesellschaft 1234567890123456 " + "-" * 40)]
    table(spark, docs).write.parquet(f"{scratch_dir}/documents.parquet")
    spans = {r.doc_id: r.spans for r in secret_spans(spark, scratch_dir).collect()}
    assert spans.pop(1000) == ""
    assert sum(s == "random:4:36" for s in spans.values()) >= 0.98 * len(spans) and spans[0]


def test_keys_of_letters_and_long_words(spark):
    rng = random.Random(9)
    # Made-up keys without a digit.
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(100)]
    words = """Donaudampfschifffahrtsgesellschaft Rindfleischetikettierung Arbeiterunfallversicherungsgesetz counterrevolutionaries electroencephalogram
        uncharacteristically anticonstitutionnellement intergouvernementalisation electroencefalografista desproporcionadamente abcdefghijklmnopqrstuvwxyz
        AbstractSingletonProxyFactoryBean dropGlobalTempView createOrReplaceTempView MAXIMUM_ALLOWED_CONNECTIONS 4929348385146306""".split()
    rows = scan_secrets(table(spark, list(enumerate(keys + words))), train_models(labelled_samples(spark))).collect()
    found = {r.doc_id for r in rows if r.spans}
    assert len(found & set(range(100))) >= 98 and not found - set(range(100))


def test_secrets_equal_the_patterns_and_long_texts_take_linear_time():
    rng = random.Random(10)
    # Made-up assignments, keys and digits.
    pieces = ["password=", "Secret: '", "api_key\"=\"", "token", " = ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, "deadbeef", "é", " ", "\n", "x", "-", "K"]
    models = MarkovModels(np.ones(68**2), np.ones(68**2))
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]
    for text in texts:
        assert [(kind, a, b) for a, b, kind in scan_text(text, models)] == brute_force.base_secrets(text)
    start = time.perf_counter()
    scan_text("password=abcdefgh1234 " + "token: 0123456789abcdef some_long_identifier_name " * 60_000, models)
    # Comparing each string with each secret would take an hour.
    assert time.perf_counter() - start < 60


def test_page_text(spark):
    page = "<html><body class='has-sidebar'><nav><a href=/>Home</a></nav>{}<footer>Imprint</footer></body></html>"
    pages = [
        page.format("<article><header><h1>A &amp; B</h1></header><p>One<b> two</b><br>three<div class=ad-slot>Buy</div><p>End.</article><div id=comments>Nice</div>"),
        page.format("<div><p>" + "Long text. " * 20 + "</p><p>Short.</p></div><script>var x = '</p>';</script>"),
        None, "", "<p>cut <b", "plain",
    ]
    rows = extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows] == ["A & B\nOne two three\nEnd.", ("Long text. " * 20).strip() + "\nShort.", "", "", "cut", "plain"]


def test_page_text_begins_and_ends_with_the_surge():
    long = "Long text. " * 20
    advert = "<div class=ad><p>Buy</p><p>now</p><p>or</p><p>never</p></div>"
    menu = "<div>Home</div><div>Products</div><div>Contact</div>"
    links = "<ul>" + "<li><a href=/>More</a></li>" * 5 + "</ul>"
    page = f"<body>{menu}<h1>Title</h1><p>By us</p><p>{long}</p>{advert}<p>The end.</p>{links}<div>Imprint</div></body>"
    assert main_text(page).split("\n") == ["Title", "By us", long.strip(), "The end."]
    assert main_text(f"<body>{menu}<div>{long}</div><p><a href=/>A source</a></p><p>{long}</p></body>").split("\n") == [long.strip(), "A source", long.strip()]
    assert main_text(f"<body><article>Teaser</article>{links}<div>{long}</div></body>") == long.strip()


def test_page_furniture_inside_and_before_the_text():
    long = "Long text. " * 20
    page = f"""<article><p>{long}</p><p class="advertisement">Buy now</p><p>More.</p><ul><li>one</li><li class="related">Other story<li>two</ul>
        <section class="social-history"><p>About people.</p></section><p>See <a href="x>here</a> now.</p></article>"""
    assert main_text(page).split("\n") == [long.strip(), "More.", "one", "two", "About people.", "See here now."]
    assert main_text(f"<p>Home</p><p>Products</p><p>Contact</p><div>{long}</div>") == long.strip()
    links = "<div><a href=/>Another story</a></div>" * 4
    assert main_text(f"<article><p>{long}</p>{links}</article>") == long.strip()


def test_packing_keeps_every_token_once(spark):
    sizes = [1, 8192, 8193, 20000, 1000, 1024, 1024, 3000, 5000, 0, None] * 5
    rows = pack_documents(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long"), group_documents=20).collect()
    used = Counter()
    for r in rows:
        used[r.doc_id] += r.n_tokens
    assert used == {i: n for i, n in enumerate(sizes) if n}
    sequences = {}
    for r in rows:
        sequences.setdefault((r.sequence, r.sequence_length), []).append((r.sequence_start, r.n_tokens))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, length), pieces in sequences.items():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        assert length == min(x for x in LENGTHS if x >= sum(pieces[-1]))


def test_packing_keeps_ids_beside_null_ones(spark):
    rows = [(9007199254740993, 5), (None, 7), (9007199254740993, 5), (3, 9000)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in packed) == [(0, 7), (3, 808), (3, 8192), (9007199254740993, 5), (9007199254740993, 5)]


def plain_best_fit(sizes, lengths):
    """Sequence lengths and their pieces' sizes: the longest piece opens, and the longest that fits follows."""
    waiting, made = sorted(sizes, reverse=True), []
    while waiting:
        trials = []
        for length in lengths:
            if length >= waiting[0]:
                left, taken = list(waiting), []
                while fits := [x for x in left if x <= length - sum(taken)]:
                    taken.append(fits[0])
                    left.remove(fits[0])
                trials.append((length * (1 + 0.1 * length / max(lengths)) / sum(taken), length, taken))
        taken = min(trials)[2]
        for x in taken:
            waiting.remove(x)
        made.append((min(x for x in lengths if x >= sum(taken)), taken))
    return made


def test_packing_equals_plain_best_fit():
    rng = random.Random(7)
    for _ in range(60):
        sizes = [rng.choice([rng.randint(1, 64), rng.randint(1, 9)]) for _ in range(rng.randint(1, 40))]
        sequence, offset, lengths = pack_sizes(np.array(sizes), (8, 16, 32, 64))
        found = [(int(length), [sizes[i] for i in sorted(np.flatnonzero(sequence == k), key=lambda i: offset[i])]) for k, length in enumerate(lengths)]
        assert found == plain_best_fit(sizes, (8, 16, 32, 64))


def test_token_files_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    docs = corpus() + [(500, "it's  <|endoftext|> 12.5!! 　x\r\n\n y...")]
    write_tokens(table(spark, docs), f"{scratch_dir}/tokens", TOKENIZER)
    rows = token_checksums(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect()
    start = 0
    for row, (doc, text) in zip(rows, docs, strict=True):
        ids = [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_give_the_ids_of_whole_texts(monkeypatch):
    draw = random.Random(5)
    # Made-up pieces that tokenizers cut in different ways.
    pieces = ["don't", "Größe,", "ÿ%%%", "word", "word!!", "word.'s", "x÷y", "ª", "12a", "&&&", "\n", "\t", " ", "\u00a0", "中文", "e\u0301", "a<|endoftext|>", "A" * 300, "\x00", "\x85", ",a", "😀", ""]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " ", " ", "\n"]) for _ in range(draw.randrange(30))) for _ in range(2000)]
    words = WordTokens(TOKENIZER)
    whole = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in words.encode(texts)] == whole
    assert words.lengths(texts).tolist() == [len(ids) for ids in whole]
    # A cache that overflows again and again, with few and with most of its words met twice.
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 300)
    for size in (20, 400):
        monkeypatch.setattr(tokens, "CACHED_WORDS", size)
        assert [ids.tolist() for ids in WordTokens(TOKENIZER).encode(texts)] == whole


def test_words_at_line_breaks_are_met_again():
    words = WordTokens(TOKENIZER)
    words.encode(["a two b", "a c\nthree b"])
    known = len(words.index)
    assert words.encode(["a two\nthree b"])[0].tolist() == words.tokenizer.encode("a two\nthree b", add_special_tokens=False).ids
    assert len(words.index) == known


def test_numbered_words_are_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        assert numbered_words([b"a b a", b"c b"])[0] == [b"a", b"b", b"c"]
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_quality(spark):
    docs = corpus()
    rows = quality_report(table(spark, docs)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [brute_force.quality_counts(t) for _, t in docs]
    assert not any(r.kept and r.base_failed for r in rows)


def test_word_order_model(spark):
    docs = [t.encode() for _, t in corpus() if t]
    texts = spark.createDataFrame([(bytearray(t),) for t in docs + docs[:9]], "text binary").repartition(3)
    model = train_words(texts, 1)
    words, codes = numbered_words(docs)
    below = np.array([-0.5 - len(w) for w in words])
    found = score_words(model, words, codes, below)
    assert np.allclose(found, brute_force.word_order_scores(docs, lambda w: -0.5 - len(w), model.cuts))


def test_stored_word_pairs_take_four_bytes(spark):
    rng = random.Random(9)
    docs = [" ".join(rng.choice("abcdefgh") for _ in range(400)).encode() for _ in range(12)] + [b"x y", b"a x y", b"a z", b""]
    model = train_words(spark.createDataFrame([(bytearray(t),) for t in docs], "text binary"), 1)
    before = {}
    for text in docs:
        words = [None, None, *text.split()]
        for first, second, third in zip(words, words[1:], words[2:]):
            before.setdefault((second, third), set()).add(first)
    assert max(map(len, before.values())) < MANY
    assert os.path.getsize(local_copy(f"{model.pairs}.packed")) == 4 * sum(len(b) > 1 for b in before.values())
    # Pairs that follow many different words are counted in full.
    docs = [f"n{i} a b c n{i % 25} b a".encode() for i in range(40)] + docs
    model = train_words(spark.createDataFrame([(bytearray(t),) for t in docs], "text binary"), 1)
    words, codes = numbered_words(docs)
    found = score_words(model, words, codes, np.array([-0.5 - len(w) for w in words]))
    assert np.allclose(found, brute_force.word_order_scores(docs, lambda w: -0.5 - len(w), model.cuts))


def test_finished_jobs_leave_no_shuffle_files(spark):
    folders = [str(f) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]

    def shuffled():
        return {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data")}

    before = shuffled()
    with freed_shuffles(spark):
        stored(spark.range(1000).groupBy(F.col("id") % 7).count())
    assert shuffled() <= before


def test_shuffled_words_are_less_likely(spark):
    rng = random.Random(8)
    phrases = [[f"w{rng.randrange(400)}" for _ in range(6)] for _ in range(60)]
    texts = [" ".join(w for p in rng.sample(phrases, 20) for w in p) for _ in range(200)]
    shuffled = [" ".join(rng.sample(t.split(), 120)) for t in texts[:4]]
    copies = [(t, "copies") for t in texts[:1] * 30]
    docs = [(i, *row) for i, row in enumerate([(t, "en") for t in texts + shuffled] + copies)]
    rows = quality_report(spark.createDataFrame(docs, "doc_id long, text string, lang string")).orderBy("doc_id").collect()
    assert not any(r.kept for r in rows[200:204])
    assert all(r.kept for r in rows[:200]) and all(r.kept for r in rows[204:])


def test_shards(spark):
    docs = corpus()
    rows = shard_rows(table(spark, docs), 7, block_rows=10).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == [d for d, _ in docs]
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_shards_do_not_depend_on_settings_or_column_names(spark):
    rows = spark.range(500).selectExpr("id AS doc_id", "id % 7 AS block", "id AS rank", "'x' AS place", "id % 3 AS `a.b`", "0 AS row", "1 AS start", "2 AS bin")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for partitions in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(sorted(map(tuple, shard_rows(rows.repartition(int(partitions)), 7, block_rows=40).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and [r[:8] for r in found[0]] == sorted(map(tuple, rows.collect()))
    assert shard_rows(rows.limit(0), 7).isEmpty()


def test_hypergeometric_draws():
    rng = random.Random(2)
    drawn = [hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(drawn) - 6) < 0.05 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.1
    matrix = np.array(communication_matrix([5, 0, 17, 9], [11, 10, 10], 1))
    assert matrix.sum(1).tolist() == [5, 0, 17, 9] and matrix.sum(0).tolist() == [11, 10, 10]


