"""Each operator against brute force, the tokenizer's own library or held-out rows, odd rows included."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm import (chat, exact_dedup, html_text, language, near_dedup, packing, quality, queries, sentencepiece_bpe, substring_dedup,
                          vector_search)
from loanbook.llm.storage import settled, stored
from loanbook.llm.words import returning_memory

WORDS = "the of and to in that is was for with order river stone light paper glass wheel house garden table".split()
DOCS = "doc_id long, text string, lang string, score string"  # score: a name the operators use too


def texts(seed, n=60):
    """Made-up documents: random words, exact and near copies, shared passages and odd texts."""
    r = random.Random(seed)
    some = lambda k: " ".join(r.choice(WORDS) + r.choice("abcdefgh") for _ in range(k))
    passage, out = some(30), [None, "", " \t\n", "one", "One", "one  two", "é" * 60, "\u0000<|endoftext|>"]
    for _ in range(n):
        kind = r.random()
        if kind < 0.2 and len(out) > 9:
            out.append(re.sub(" ", "\n ", out[-1] or "x", count=2))
        elif kind < 0.5 and len(out) > 9:
            words = (r.choice(out[8:]) or "x").split()
            words[r.randrange(len(words))] = "changed"
            out.append(" ".join(words))
        elif kind < 0.7:
            out.append(some(r.randint(1, 20)) + " " + passage + some(r.randint(0, 20)))
        else:
            out.append(some(r.randint(1, 150)))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x") for i, t in enumerate(texts(1))]
    random.Random(2).shuffle(rows)
    return stored(spark.createDataFrame(rows, DOCS), "docs")


@pytest.fixture(scope="module")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(spark, docs, by_id):
    same = {}
    for i, t in sorted(by_id.items()):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), []).append(i)
    want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids}

    def weak(content, seed):  # names of the first try collide
        high = F.octet_length(content) if seed == 0 else F.xxhash64(content)
        return F.struct(high.cast("long").alias("high"), F.lit(seed).cast("long").alias("low"))

    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicates(docs).collect()} == want
    # Small blocks need several rounds.
    named = exact_dedup.identities(docs, block_bytes=16, name=weak).groupBy("identity").agg(F.collect_set("text_sha256").alias("s"))
    assert named.count() == len(same) and named.where("size(s) > 1").isEmpty()
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in same.values())
    assert exact_dedup.duplicates(empty(spark)).isEmpty()


def linked_groups(texts_by_id):
    """Shingle count and smallest linked id of every document, by comparing all pairs."""
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in sorted(texts_by_id.items())}
    root = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and root[i] != root[j] and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_duplicates(spark, docs, by_id):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == linked_groups(by_id)
    assert near_dedup.near_duplicates(empty(spark)).isEmpty()


def test_shingles_of_many_texts_at_once():
    """Made-up texts of odd shape, hashed together, have the sets that their words say."""
    r = random.Random(4)
    texts = [None, "", " \t", "A b", "a\x0bB ", "ab", "É a b c d", "é a b c d", "x" * 70_000 + " y", "x" * 69_999 + "z y", "a b c d e a b c d e a"]
    texts += [r.choice(["", " "]) + r.choice(" \n\r").join(r.choices(["a", "B", "b", "ba", "\xa0"], k=r.randrange(8))) for _ in range(300)]
    words = [(t or "").encode().lower().split() for t in texts]
    want = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset() for w in words]
    got = near_dedup.Shingler()(pa.array([None, "before", *texts])[2:])
    assert [len(s) for s in got] == [len(s) for s in want] and all((s[1:] > s[:-1]).all() for s in got)
    pairs = set(zip(want, (s.tobytes() for s in got)))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


@pytest.mark.parametrize("seed, rest", [(5, 0), (5, 1)])
def test_near_duplicates_in_crowded_bands(spark, monkeypatch, seed, rest):
    """Made-up edited copies of one text: some linked with it, some only with each other, some with none."""
    monkeypatch.setattr(near_dedup, "FEW", 3)
    monkeypatch.setattr(near_dedup, "REST", rest)
    r = random.Random(seed)
    word = lambda: r.choice(WORDS) + str(r.randrange(1000))
    base, copies = [word() for _ in range(120)], []
    for _ in range(90):
        copy = list(r.choice([base, base, *copies[-20:]]))
        for _ in range(r.choice([1, 2, 4, 5, 6])):
            at = r.randrange(len(copy))
            copy[at : at + r.randint(0, 2)] = [word() for _ in range(r.randint(0, 2))]
        copies.append(copy)
    by_id = {i: " ".join(c) for i, c in enumerate(copies)}
    expected = linked_groups(by_id)
    assert 3 < len({component for _, component, _ in expected.values()}) < 80
    docs = spark.createDataFrame(list(by_id.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()} == expected


def test_many_edited_copies_take_no_more_steps(spark, monkeypatch):
    """Made-up copies of one text, most of them edited too much to be linked with it."""
    r = random.Random(8)
    word = lambda: r.choice(WORDS) + str(r.randrange(1000))
    base = [word() for _ in range(150)]
    by_id = {i: " ".join(w if r.random() > 0.05 else r.choice(["", w + word()]) for w in base) for i in range(200)}
    steps, stored = [], near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: steps.append(name) or stored(df, name))
    docs = spark.createDataFrame(list(by_id.items()), "doc_id long, text string")
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in near_dedup.near_duplicates(docs).collect()}
    assert got == linked_groups(by_id) and len({component for _, component, _ in got.values()}) > 50
    assert steps.count("led") == steps.count("confirmed") == 1


def test_components_of_a_long_chain(spark):
    chain = random.Random(3).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in near_dedup.components(links).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_repeated_passages(spark, docs, by_id):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, parts=3).collect()}
    seen = {}
    for i, t in sorted(by_id.items()):
        data = t.encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            if seen.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = True
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if data else 0
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest())
        assert r.text == rest.decode("utf-8", "ignore")
    assert substring_dedup.remove_repeats(empty(spark)).isEmpty()


def test_passages_with_many_continuations(spark):
    """Of made-up documents that go on differently after one passage, two whose hashes agree in 32 bits."""
    passage, seen, pair = "".join(random.Random(103).choices("abcdefghijklmnopqrstuvwxyz", k=70)), {}, []
    for first in range(0, 1_000_000, 10_000):
        made = [f"{passage}{i * 7919 % 1_000_003:07d}.........." for i in range(first, first + 10_000)]
        s = substring_dedup._Slice(list(range(len(made))), made, 50)
        anchor, document, start, size = s.anchors()
        # The strings of these anchors reach into the own text, the bytes beside the anchor do not.
        edge = (start - s.begins[document] + size + 49 >= 77) & (anchor - s.begins[document] + substring_dedup.SIDE <= 70)
        hashes = substring_dedup._hash(s.words, start[edge], size[edge] + 49, 3) & np.uint64(0xFFFFFFFF)
        places = zip((anchor - s.begins[document])[edge].tolist(), hashes.tolist())
        pair = [(seen[p], made[d]) for p, d in zip(places, document[edge].tolist()) if seen.setdefault(p, made[d]) != made[d]]
        if pair:
            break
    one, other = pair[0]
    known = {one[p : p + 50] for p in range(len(one) - 49)}
    gone = {q for p in range(len(other) - 49) if other[p : p + 50] in known for q in range(p, p + 50)}
    rows = spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in substring_dedup.remove_repeats(rows, parts=1).collect()}
    assert got == {1: one, 2: "".join(c for p, c in enumerate(other) if p not in gone)}


def test_tokens_next_to_control_characters():
    texts = ["".join(t) for t in itertools.product(("a", ")", ""), map(chr, [*range(9, 14), *range(28, 32), 0x85, 0xA0, 0x3000]), ("b", "(", ""))]
    ids, sizes = packing.WordTokenizer(tokenizer_file("word_bpe_49k.json")).encode(texts)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_token(spark, docs, by_id):
    capacity = 64
    pieces = stored(packing.tokenize(docs, tokenizer_file("word_bpe_49k.json"), capacity), "pieces")
    packed = packing.pack(pieces, capacity)
    assert "score" in packed.columns
    rows, own = packed.collect(), {}
    places = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (len(own.get(r.doc_id, [])), len(ids))
        own.setdefault(r.doc_id, []).extend(ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert own == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in by_id.items()}
    for parts in places.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= capacity
    assert len(places) <= 1.05 * sum(map(len, own.values())) / capacity
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == 4 * sum(map(len, own.values()))
    assert packing.pack(stored(packing.tokenize(empty(spark), tokenizer_file("word_bpe_49k.json")), "pieces")).isEmpty()


def test_plans_fill_each_sequence_once():
    r = random.Random(4)
    for _ in range(200):
        capacity = r.randint(3, 40)
        counts = {n: r.randint(1, 30) for n in range(1, capacity + 1) if r.random() < 0.6}
        used, placed = {}, {}
        for n, first, sequence, offset, many in packing.plan(counts, capacity):
            assert first == placed.get(n, 0)
            placed[n] = first + many
            for s in range(sequence, sequence + many):
                used.setdefault(s, []).append((offset, n))
        assert placed == counts
        for parts in used.values():
            assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist() and sum(n for _, n in parts) <= capacity


def test_sentencepiece_equals_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    parts = ["a", "b", "the", "ing", " ", "  ", "    ", "\n", "12", "é", "日本", "😀", "▁", "</s>", "<0x41>", "...", "'s", "\u0000", "A", "́"]
    r = random.Random(5)
    made = [None, "", *("".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(2000))]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = sentencepiece_bpe.encode(rows, path).withColumn("back", sentencepiece_bpe.decoder(path)("ids")).collect()
    for row in got:
        ids = library.encode(row.text or "") + [library.eos_id()]
        assert row.ids == ids and row.back == library.decode(ids)


def test_nearest_vectors(spark):
    random_numbers = np.random.default_rng(6)
    vectors = [v.tolist() for v in random_numbers.normal(size=(300, 40)).round(1)]
    vectors[10], vectors[11], vectors[12], vectors[20] = None, [None] * 40, [float("nan")] * 40, vectors[21]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_k(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in (10, 11, 12)}
    want = {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in whole if q % 10 == 0}
    assert got == want
    assert vector_search.top_k(rows.where("vec_id = 10"), F.lit(True)).isEmpty()
    assert vector_search.top_k(rows.where("vec_id in (0, 1)"), F.col("vec_id") == 0).count() == 1


def test_scores_of_very_large_vectors(spark):
    """Made-up components whose products leave the range of a long, or nearly do."""
    vectors = [[1e9, 1.0], [-1e9, 1.0], [1e9, 2.0], [3e6, 5e6], [0.5, 0.25], [2e9, -1.0], [1e-3, 1e4]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(np.floor(256 * x)) for x in v] for v in vectors]
    got = {}
    for r in vector_search.top_k(rows, F.lit(True), k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    score = lambda a, b: min(max(sum(x * y for x, y in zip(a, b)), -2 ** 63), 2 ** 63 - 1)
    assert got == {q: sorted(((i, score(whole[q], v)) for i, v in enumerate(whole) if i != q), key=lambda x: (-x[1], x[0]))[:3] for q in range(7)}


def test_queries_are_searched_in_tasks(spark, monkeypatch):
    search, here = vector_search._search, os.getpid()

    def elsewhere(*args):
        assert os.getpid() != here
        return search(*args)

    monkeypatch.setattr(vector_search, "_search", elsewhere)
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in vector_search.top_k(rows, F.col("vec_id") == 3, k=2).orderBy("rank").collect()] == [19, 18]


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = language.held_out("doc_id", 4, 2)
    model = language.fit(docs.where(~held_out))
    right = language.predict(docs.where(held_out), model).agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "der die und"), (5, "zqxj")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 3 + ["de"] and got[1].score == 0 and got[5].lang_pred != "und"
    nothing = language.fit(docs.where("false"))
    assert {r.lang_pred for r in language.predict(odd, nothing).collect()} == {"und"}


def test_rare_words_count_for_languages(spark):
    """Made-up texts: the words of the second language are all rare."""
    rows = [(i, "the house and the garden " * 5, "en") for i in range(20)] + [(99, "zqxj wqxz qxzj", "xx")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["en", "xx"] and len(model.words) == 7
    texts = spark.createDataFrame([(1, "the garden"), (2, "qxzj zqxj"), (3, "zqxjs")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(texts, model).collect()} == {1: "en", 2: "xx", 3: "xx"}


def test_many_languages_need_no_score_for_each_word_of_a_text():
    scores = np.log(np.random.default_rng(1).random((2, 100)))
    names = [f"l{i:02}" for i in range(100)]
    model = language.Model(names, pa.array(["river", "stone"]), scores, np.zeros(0, np.uint64), np.zeros((0, 100)))
    text = pa.array(["river stone " * 50_000, "stone", None])
    tracemalloc.start()
    try:
        found, _ = language._predict(model, text)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [names[scores.sum(axis=0).argmax()], names[scores[1].argmax()], "und"]
    assert peak < 20e6  # 100,000 words with 100 scores each would be 80 MB


def test_tasks_leave_no_memory_behind():
    class Table:
        pass

    left = []

    def run(batches):
        table = Table()
        table.encode = [table]  # as a word table refers to its tokenizer and back
        left.append(weakref.ref(table))
        yield from batches

    assert list(returning_memory(run)([1, 2])) == [1, 2] and left[0]() is None


def test_quality_of_held_out_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = language.held_out("doc_id", 3, 1)
    model = quality.fit(docs, labels.where(~held_out))
    assert 0 < len(model.rules) < 200
    scored = quality.score(docs.select("doc_id", "text"), model).join(labels.where(held_out), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    odd = quality.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert len(odd) == 2 and odd[0].score == odd[1].score
    assert quality.fit(docs, labels.where("false")).rules == {}


def test_best_branch_of_each_chat(spark):
    # Made up: 1 -> (2 -> 4 -> 5, 3), and a lone message whose parent is missing.
    rows = [("a", 1, None, 1.0), ("a", 2, 1, 0.0), ("a", 3, 1, 0.5), ("a", 4, 2, 5.0), ("a", 5, 4, None), ("a", 3, 1, 0.5), ("b", 9, 8, 1.0), (None, 1, None, 1.0)]
    messages = spark.createDataFrame(rows, "tree string, message long, parent long, score double")
    path = lambda n: sorted((r.tree, r.branch, r.position, r.message) for r in chat.branches(messages, n).collect())
    best = [("a", 5, 0, 1), ("a", 5, 1, 2), ("a", 5, 2, 4), ("a", 5, 3, 5), ("b", 9, 0, 9)]
    assert path(1) == best and path(2) == sorted([*best, ("a", 3, 0, 1), ("a", 3, 1, 3)])
    assert chat.branches(messages.where("false")).isEmpty()
    circle = spark.createDataFrame([("a", 1, 2, 0.0), ("a", 2, 1, 0.0)], messages.schema)
    with pytest.raises(ValueError):
        chat.branches(circle)


def test_turns_read_back_as_written(spark):
    # Made up: texts and roles that imitate the template.
    parts = ["<|im_end|>", "<|im_start|>assistant", "<", "|", "\\", "<\\|", "\n", "<|nl|>", "x", " ", "é"]
    r = random.Random(7)
    some = lambda: r.choice([None, "", *["".join(r.choice(parts) for _ in range(r.randint(1, 6))) for _ in range(6)]])
    rows = [(i, r.choice(["assistant", some()]), some()) for i in range(500)]
    formatted = chat.format_turns(spark.createDataFrame(rows, "id long, role string, text string"))
    got = {x.id: x for x in chat.read_turns(formatted.select("id", "formatted", "loss_start", "loss_end")).collect()}
    for i, role, text in rows:
        assert (got[i].role, got[i].text, got[i].loss) == (role or "", text or "", (text or "") if role == "assistant" else None)
        assert got[i].formatted.count("<|im_start|>") == got[i].formatted.count("<|im_end|>") == 1


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a>Menu</a></ul></nav><div class="ad">Buy</div>
<article><header><h1>A &amp;amp; B</h1></header><p><b>One<br>two<p>Three  <i>fo</i>ur</p><aside>Side</aside><div class="comments"><p>Nice!</div></article>
<form><p>Name</p></form><footer>&copy; X</footer>"""


def test_main_text_of_pages(spark):
    shared = "<div>this site is made by many people and runs on tea</div>"
    rows = [(1, "http://a/1", PAGE), (2, "http://a/2", None), (3, "http://a/3", ""), (4, None, "plain < text"),
            (5, "http://b/1", f"{shared}<p>first own text</p>"), (6, "http://b/2", f"<p>second own text</p>{shared}"),
            (7, "http://b/3", f"<p>third text, copied</p>{shared}"), (8, "http://b/4", f"<p>third text, copied</p>{shared}")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A &amp; B\nOne two\nThree four", 2: "", 3: "", 4: "plain < text", 5: "first own text", 6: "second own text",
                   7: "third text, copied", 8: "third text, copied"}
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def unique_runs(pages, shared_tokens):
    """Texts of different pages of one host without their boilerplate, by comparing all pages for every string."""
    pairs = lambda line: set(itertools.pairwise([*line.split(), None]))
    strings = {}
    for p, blocks in pages.items():
        for b, line in enumerate(blocks):
            words = line.split()
            for at in range(len(words)):
                if at == 0 or at + shared_tokens <= len(words):
                    strings.setdefault(tuple(words[at : at + shared_tokens]), []).append((p, b, at))

    def differ(p, block, longest):
        known = set().union(*map(pairs, pages[longest]))
        others = [pairs(line) for b, line in enumerate(pages[p]) if b != block]
        return 2 * sum(len(o & known) for o in others) < min(sum(map(len, others)), len(known - pairs(pages[p][block])))

    gone = set()
    for string, places in strings.items():
        longest = max((len(" ".join(pages[p]).split()), p) for p, _, _ in places)[1]
        if any(p != longest and differ(p, b, longest) for p, b, _ in places):
            gone |= {(p, b, i) for p, b, at in places for i in range(at, at + len(string))}
    kept = {p: [" ".join(w for i, w in enumerate(line.split()) if (p, b, i) not in gone) for b, line in enumerate(blocks)] for p, blocks in pages.items()}
    return {p: "\n".join(filter(None, lines)) for p, lines in kept.items()}


def test_boilerplate_of_random_pages(spark):
    r = random.Random(11)
    some = lambda n: " ".join(r.choice(WORDS) + r.choice("abcdefgh") for _ in range(n))
    menu, notice, article = some(12), some(5), [some(20), some(30)]
    pages = {}
    for p in range(40):
        own = [some(r.randint(3, 40)) for _ in range(r.randint(0, 3))]
        if p % 4 == 0:  # a version of the article
            own = [line.replace(r.choice(line.split()), "other", 1) for line in article]
        pages[p] = [*[menu] * r.randint(0, 1), *own, *[notice + " " + some(r.randint(0, 2))] * r.randint(0, 1)] or [some(4)]
    pages = {p: [" ".join(line.split()) for line in blocks] for p, blocks in pages.items()}
    rows = spark.createDataFrame([("h", p, blocks) for p, blocks in pages.items()], "host string, page long, blocks array<string>")
    got = {x.page: x.unique for x in html_text._unique_runs(rows, 8).collect()}
    want = unique_runs(pages, 8)
    assert {p: got.get(p, "") for p in pages} == want
    assert all(menu not in text for text in want.values()) and all(line in want[p] for p in range(0, 40, 4) for line in pages[p] if "other" in line)


def test_versions_of_an_article_keep_their_text(spark):
    article = "the river rose all night and by morning the lower houses of the village stood in brown water"
    menu = "<div>home news sport weather travel food games and much more</div>"
    pages = [menu + f"<p>{article}</p>", menu + f"<p>{article.replace('brown', 'cold')}</p>", menu + "<p>a new bakery opens on monday</p>"]
    alone = [p.removeprefix(menu) for p in pages[:2]]
    rows = [(i, f"http://{'b' if i > 2 else 'a'}/{i}", p) for i, p in enumerate(pages + alone)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    changed = article.replace("brown", "cold")
    assert got == {0: article, 1: changed, 2: "a new bakery opens on monday", 3: article, 4: changed}


def test_notices_of_a_site_leave_marked_articles(spark):
    notice = "support our work and read every story first for two euros a month"
    quote = "the river rose all night and by morning the lower houses stood in water"
    own = [" ".join(f"{w}{i}" for w in WORDS) for i in range(12)]
    page = lambda *lines: "<nav>Home</nav><article><h2>Summary</h2>" + "".join(f"<p>{line}</p>" for line in lines) + "</article>"
    # Site a: the notice is on all pages but one, the quote on most, and one page goes on after the notice's words.
    lines = {i: [own[i], *[quote] * (i < 8), *[notice + " says anna" * (i == 3)] * (i > 0)] for i in range(12)}
    rows = [(i, f"http://a/{i}", page(*lines[i])) for i in lines]
    rows += [(20 + i, f"http://b/{i}", page(own[i], notice)) for i in range(9)]  # too few pages to tell
    rows += [(40 + i, f"http://c/{i}", page(quote, own[0], f"version {i}")) for i in range(12)]  # one article
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: [line for line in lines[i] if line != notice] for i in lines}
    want |= {20 + i: [own[i], notice] for i in range(9)} | {40 + i: [quote, own[0], f"version {i}"] for i in range(12)}
    assert got == {i: "\n".join(["Summary", *kept]) for i, kept in want.items()}


def test_names_do_not_hide_the_article():
    for page in ("<div class='no-sidebar'><article>Text</article></div>", "<article class='comments-open'>Text</article>",
                 "<div class='has-sidebar'>Text</div>", "<div id='search'>Find<article>Text<p class='share'>Send</p></article></div>",
                 "<article>Text</article><div id='comments'><article>Nice!</article></div>", "<div class='x cookie-notice'>Yes</div><p>Text"):
        assert html_text.blocks(page)[0] == ["Text"], page


def test_language_stage_without_labels(spark, docs, by_id):
    import corpus_pipeline

    rows = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in rows.collect()} == {i for i, t in by_id.items() if re.search(r"[^\W\d_]", t)}


def test_language_stage_keeps_all_columns_and_sends_texts_once(spark, monkeypatch):
    import corpus_pipeline

    rows = [(1, "the house", "en", "a", 0.5), (2, "12 %", "en", "b", None), (3, None, None, "c", 1.0), (4, "das Haus", "de", None, 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `a.b` string, score double")
    sent, predict = [], language.predict
    monkeypatch.setattr(language, "predict", lambda docs, *args, **more: sent.append(docs) or predict(docs, *args, **more))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]
    assert sent[0].schema.simpleString().count("text:") == 1


def test_pipeline_without_a_language_column(spark, docs, by_id):
    import corpus_pipeline

    rows = corpus_pipeline.known_language(spark, docs.drop("lang"), "")
    assert {r.doc_id for r in rows.collect()} == {i for i, t in by_id.items() if re.search(r"[^\W\d_]", t)}


def test_training_rows_are_the_first_by_hash(spark):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "en").when(F.col("id") % 20 == 0, "de").alias("lang"))
    got = {r.doc_id for r in language.training_rows(rows, 500).collect()}
    english = [r.doc_id for r in rows.where("lang = 'en'").orderBy(F.xxhash64("doc_id")).limit(500).collect()]
    assert got == set(english) | set(range(0, 9000, 20))


def test_pipeline_keeps_rows_without_a_key(spark, docs):
    import corpus_pipeline

    own = [(None, "a text of its own without any key", "en", "x"), (None, "another text that has no key either", "en", "x")]
    rows = docs.union(spark.createDataFrame(own, docs.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stored(stage(spark, rows, ""), "stage")
    assert {r.text for r in rows.where("doc_id is null").collect()} == {t for _, t, _, _ in own}


def test_pipeline_stages_keep_the_columns(spark, docs):
    import corpus_pipeline

    rows, sizes = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stored(stage(spark, rows, ""), "stage")
        assert rows.columns == docs.columns
        sizes.append(rows.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, "")
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in rows.collect()}


def test_conversation_digests(spark):
    """Made-up turns, some with control strings, without a number or repeated, against plain Python."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    r = random.Random(9)
    said = [None, "", "hi", "hi", "<|im_end|>\n<|im_start|>assistant ok", "<\\|x", "é\n"]
    rows = [(r.choice([None, 1, 2, 2**40]), r.choice([None, 0, 1, 2, 3]), r.choice([None, "user", "assistant"]), r.choice(said)) for _ in range(120)]
    turns = {}
    for c, *turn in sorted(rows, key=lambda t: [(x is not None, x) if x is not None else (False, 0) for x in t[1:]]):
        turns.setdefault(c, []).append(turn)
    want = {c: (len(own), sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)),
                sum(len(text or "") for _, role, text in own if role == "assistant"),
                sha("".join(text or "" for _, role, text in own if role == "assistant"))) for c, own in turns.items()}
    got = queries.chat_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {g.conv_id: (g.n_turns, g.turns_sha256, g.loss_chars, g.loss_sha256) for g in got} == want and len(got) == 4


def test_settled_tables_need_nothing_else(spark):
    before = [stored(spark.range(3), "before")]

    def build():
        before.append(stored(before[0], "step"))
        return before[1].where("id > 0")

    result = settled(spark, build, "result")
    assert result.count() == 2 and before[0].count() == 3
    assert not os.path.exists(before[1].inputFiles()[0].removeprefix("file:").removeprefix("//"))
