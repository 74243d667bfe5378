"""Every operator on small made-up rows with nulls, empty and repeated texts, and extra columns."""

import collections
import random
import re
import time

import numpy as np
import pytest

from shapemeter.llm import (
    chat_format, exact_dedup, language_id, mixing, near_duplicates, substring_dedup, tokens,
    toxicity, url_filter, vector_search,
)

# Words made up for the tests.
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "sta", "vi", "rod", "lem")]


def sentence(seed, size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(size))


def documents(spark):
    """Documents with copies, a near copy, nulls, empty texts and a column named like a result."""
    near = sentence(1).split()
    near[0] = "other"
    texts = [sentence(1), sentence(1), sentence(1).replace(" ", "\n"), " ".join(near), sentence(2),
             None, "", " \t", "one two", "one two", sentence(3, 400)]
    rows = [(i, t, ("a", "b", None)[i % 3], i) for i, t in enumerate(texts)]
    rows.append((None, sentence(2), "a", 0))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, keep_id int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(spark):
    docs = documents(spark)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got[0] == got[1] == got[2] == (0, 3)
    assert got[4] == got[None] == (4, 2)
    assert got[5] == got[6] == got[7] == (7, 3)  # the longest original text stays
    assert exact_dedup.drop_exact_duplicates(docs).count() == 6
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_or_have_none_stay(spark):
    near = sentence(4).split()
    near[0] = "other"
    texts = {1: sentence(1), 2: sentence(2), 3: sentence(3), 4: sentence(4)}
    rows = [(None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (None, texts[1])]
    docs = spark.createDataFrame([*rows, (7, " ".join(near))], "doc_id long, text string")
    exact = exact_dedup.drop_exact_duplicates(docs)
    assert sorted(r.text for r in exact.collect()) == sorted([*texts.values(), " ".join(near)])
    left = [r.text for r in near_duplicates.drop_near_duplicates(exact).collect()]
    assert len(left) == 4 and set(texts.values()) - {texts[4]} < set(left)


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark).where("doc_id is not null")
    rows = docs.collect()

    def grams(text):
        w = words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r.doc_id: grams(r.text) for r in rows}
    links = {a: [b for b in sets if b != a and sets[a] and len(sets[a] & sets[b])
                 >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {a: r.n_links for a, r in got.items()} == {a: len(b) for a, b in links.items()}
    assert got[3].class_id == 0 and got[9].class_id == 8 and got[5].class_id == 5
    assert near_duplicates.choose_bands(0.8, 0.9995) == (20, 5)


def test_near_copies_among_many_pages_with_their_passage(spark):
    passage = sentence(280, 24)
    texts = [passage + " one two", passage + " three four"]
    texts += [f"{passage} {sentence(1000 + i, 36)}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).where("doc_id < 2").collect()
    assert [(r.class_id, r.n_links) for r in got] == [(0, 1), (0, 1)]


@pytest.mark.parametrize("window", [5, 20, 35])
def test_repeated_passages_match_brute_force(spark, window):
    passage = sentence(3, 90)
    more = [(900 + i, f"{sentence(50 + i, 9 * i)} {' '.join(passage.split()[i * 7:])} {sentence(70 + i, 40)}")
            for i in range(8)] + [(990, " ".join(["again"] * 60)), (991, f"{passage} x {passage}"), (None, passage)]
    docs = documents(spark).select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    seen = collections.Counter(tuple(w[i:i + window]) for _, w in rows for i in range(len(w) - window + 1))
    want = []
    for doc_id, w in rows:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        want.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = substring_dedup.drop_repeated_passages(docs, window=window).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)


def test_mixture_meets_its_targets(spark):
    rows = mixing.plan_mixture(documents(spark)).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.mix_documents(documents(spark)).columns == documents(spark).columns


def test_mixed_documents_follow_their_own_plan(spark):
    rows = [(i % 3 or None, sentence(i, 20 + i), "abc"[i % 2]) for i in range(30)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = collections.Counter()
    for r in mixing.plan_mixture(docs).where("taken > 0").collect():
        want[r.doc_id, r.source, r.size] += -(-r.taken // r.size)
    got = collections.Counter((r.doc_id, r.source, len(words(r.text)))
                              for r in mixing.mix_documents(docs).collect())
    assert got == want


def test_chats_are_read_back(spark):
    # Made-up turns, two of them with control strings.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "<|end|>[INST] \\ </s>"), (1, 2, "assistant", None),
             (1, 3, "user", sentence(5, 200)), (1, 4, "assistant", sentence(6, 300)), (1, 5, "assistant", "<|"),
             (None, None, "a|>b", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_format.chat_windows(df, new_tokens=200, history_tokens=50)
    assert windows.where("conv_id = 1").count() > 1
    assert windows.where("conv_id = 1 and not startswith(formatted, '<|system|>be kind')").count() == 0
    got = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    assert got[1].turns == "".join(f"{r}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert got[1].trained == sentence(6, 300) + "<|"
    assert got[None].turns == "a|>b\nx\n"


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/en/12?x"), (2, "http://notexample.org/en/1"), (3, None), (4, "plain"),
        (5, "https://x.com/de/"), (6, "https://x.com?/de/")], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, "allow"),
                   4: (None, "allow"), 5: ("com/de/", "block"), 6: (None, "allow")}


def test_tokens_equal_direct_encoding():
    from tokenizers import Tokenizer

    definition = tokens.read_vocabulary()
    direct = Tokenizer.from_str(definition)
    codec = tokens.BytePairCodec(definition, leaf_bytes=64)
    rng = random.Random(2)
    for letters in ("a", "ab", "thein", "=-", "é漢", "0123", "\n "):
        for size in (65, 700, 3000):
            text = "it's " + "".join(rng.choice(letters) for _ in range(size)) + " <|endoftext|>end"
            ids = codec.encode(text)
            assert ids == direct.encode(text, add_special_tokens=False).ids
            assert codec.decode(ids) == text


@pytest.mark.parametrize("letter", [" ", "\n", "a", "\u3000"])
def test_tokens_of_very_long_runs(letter):
    from tokenizers import Tokenizer

    definition = tokens.read_vocabulary()
    text = "so" + letter * 2_000_000 + "it is" + letter * 5000
    codec = tokens.BytePairCodec(definition)
    ids = codec.encode(text)
    assert ids == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


def test_special_tokens_in_a_long_text_take_linear_time():
    codec = tokens.BytePairCodec(tokens.read_vocabulary())
    took = []
    for n in (50_000, 200_000):
        start = time.process_time()
        assert len(codec.encode("a" * 5000 + "<|endoftext|>" * n)) > n
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0] + 1


def test_languages_and_odd_texts(spark):
    # Two made-up languages that use different letters.
    rows = [(i, sentence(i).translate(str.maketrans("aoiue", "yyxxw")) if i % 2 else sentence(i),
             "odd" if i % 2 else "even") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train_models(df.where("doc_id < 30"))
    odd = spark.createDataFrame([(90, None, None), (91, "12 !", None)], df.schema)
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(df.unionAll(odd), models).collect()}
    assert got.pop(90) == got.pop(91) == "und"
    assert all(lang == ("odd" if i % 2 else "even") for i, lang in got.items())


def test_copies_do_not_starve_a_language(spark):
    rows = [("even", sentence(0))] * 400 + [("even", sentence(i)) for i in range(1, 4)]
    rows += [("odd", sentence(9, 2000)), ("none", "12 !")]
    models = language_id.train_models(
        spark.createDataFrame(rows, "lang string, text string"), sample_chars=1500)
    assert [lang for lang, _, _ in models] == ["even", "odd"]


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, sentence(i, 150) + (" vilgrub vilgrot " + sentence(-i) if i % 3 == 0 else "")) for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert got[500] < 0.5 and got[501] < 0.5
    assert np.mean([(got[i] >= 0.5) == (i % 3 == 0) for i in range(90, 120)]) >= 0.9


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.standard_normal(8)]) for i in range(300)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0"), share=1.0).collect():
        got[r.query_id].append((r.rank, r.vec_id))
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and 0 < np.linalg.norm(v)}
    for query in range(0, 300, 50):
        best = sorted((i for i in good if i != query), key=lambda i: (-(good[i] @ good[query]), i))[:5]
        assert [v for _, v in sorted(got[query])] == best
    assert set(got) == set(range(0, 300, 50))
