"""The text operators on small rows made up for the tests, odd rows included."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketfin.llm import logistic, quality, simhash_dedup
from marketfin.llm.decontamination import find_contamination, remove_contaminated
from marketfin.llm.language_id import even_shares, identify_language
from marketfin.llm.line_dedup import join_lines, remove_wide_lines
from marketfin.llm.quality import fit_ranking, learn_quality, quality_score, text_features
from marketfin.llm.shared import sampled
from marketfin.llm.subword import PieceLattice, decode_pieces, encode_texts
from marketfin.llm.toxicity import Grammar, score_toxicity, stems

DOCS = "doc_id long, text string, lang string, source string, gram string, node string, line string, id string"
ITEM = "one two three four five six seven eight nine ten eleven twelve"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with extra columns named like ones that the operators use."""
    full = [tuple(r) + (None,) * (4 - len(r)) + ("g", "n", "l", "i") for r in rows]
    return spark.createDataFrame(full, DOCS)


ODD = [(1, None), (2, ""), (3, " \n "), (None, "no id"), (4, "same"), (4, "same"), (5, "Word " * 30_000)]


def test_contamination_counts_words_of_every_window(spark):
    bench = spark.createDataFrame([(7, ITEM), (10, ITEM.upper()), (8, "tiny item"), (9, None), (9, "!?")], "item_id long, text string")
    docs = documents(spark, [(20, "x " * 2500 + ITEM.title() + "! end"), (21, "a Tiny, ITEM here"), (22, "one two three")] + ODD)
    found = {r["doc_id"]: r for r in find_contamination(docs, bench).collect()}
    assert len(found) == 9
    assert (found[20]["n_words"], found[20]["n_hit"], found[20]["items"]) == (2513, 12, ["10", "7"])
    assert (found[21]["n_hit"], found[21]["items"]) == (2, ["8"])
    assert (found[22]["n_hit"], found[1]["n_words"], found[5]["n_words"]) == (0, 0, 30_000)
    shuffled = find_contamination(docs, bench, broadcast_bytes=0).where("n_hit > 0").count()
    assert shuffled == 2


def test_contaminated_documents_or_spans_go(spark):
    bench = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    docs = documents(spark, [(20, f"- Before, {ITEM}; after."), (21, "clean text")] + ODD)
    assert remove_contaminated(docs, bench).count() == docs.count() - 1
    texts = {r["doc_id"]: r["text"] for r in remove_contaminated(docs, bench, spans=True).collect()}
    assert texts[20] == "- Before, after." and texts[21] == "clean text" and texts[1] is None
    empty = bench.limit(0)
    assert remove_contaminated(docs, empty).count() == docs.count()


def test_wide_lines_keep_one_occurrence(spark):
    rows = [(i, f"own {i}\nshared notice\n\nfew sites", None, f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, "near the edge", None, f"site{i % 9}") for i in range(18)] + [r + (None, "site1") for r in ODD]
    docs = documents(spark, rows)
    result = remove_wide_lines(docs.withColumn("text", F.regexp_replace("text", "few sites", F.lit("more"))), min_sites=10)
    texts = {r["doc_id"]: r for r in result.collect()}
    assert result.count() == len(rows)
    assert texts[0]["text"] == "own 0\nshared notice\n\nmore" and texts[0]["lines_removed"] == 0
    assert all(texts[i]["text"] == f"own {i}\n" and texts[i]["lines_removed"] == 2 for i in range(6, 24))
    assert all(texts[100 + i]["text"] == "near the edge" for i in range(18))
    assert texts[1 + 0]["gram"] == "g" and remove_wide_lines(docs.limit(0)).count() == 0


def test_lines_are_never_joined_by_broadcast(spark):
    lines = spark.createDataFrame([(i, 0, 0, i % 5) for i in range(50)], "doc long, version long, at int, line long")
    chosen = spark.createDataFrame([(1,), (2,)], "line long")
    joined = join_lines(lines, chosen, "left_semi")
    assert sorted(r["doc"] for r in joined.collect()) == [i for i in range(50) if i % 5 in (1, 2)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_long_passages_go_from_three_sites_on(spark):
    rows = []
    for sites in range(2, 11):
        long, short = (" ".join(f"w{sites}x{i}" for i in range(n)) for n in (51, 50))
        rows += [(100 * sites + i, f"own {i}\n{long}\n{short}", None, f"site{i % sites}") for i in range(12)]
    removed = {r["doc_id"]: r["lines_removed"] for r in remove_wide_lines(documents(spark, rows)).collect()}
    for sites in range(2, 11):
        expected = (sites >= 3) + (sites >= 10)
        assert [removed[100 * sites + i] for i in range(12)] == [0] + [expected] * 11


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    base = [" ".join(f"w{(i * 37 + j * j) % 997}" for j in range(200)) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(base)] + [(100 + i, t + " tail") for i, t in enumerate(base[:20])] + [(200, None), (201, " ")]
    prints = {i: simhash_dedup.fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    got = simhash_dedup.near_duplicates(documents(spark, rows))
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got.collect()} == {i: (prints[i], root[i]) for i in prints}
    left = simhash_dedup.remove_near_duplicates(documents(spark, rows + [(None, "no id")]))
    assert {r["doc_id"] for r in left.collect()} == set(root.values()) | {None}
    assert simhash_dedup.near_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    first, second = (" ".join(f"{w}{i * i % 89}" for i in range(90)) for w in ("a", "b"))
    rows = [(1, first), (5, first), (5, second), (5, second), (7, second), (None, second), (None, "no id"), (None, "no id")]
    left = simhash_dedup.remove_near_duplicates(documents(spark, rows))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, "no id"), (1, first), (5, second)]
    assert left.columns == documents(spark, rows).columns


def test_quality_ranks_unseen_texts(spark):
    good = ["The quiet river runs past old houses and green fields near town %d." % i * 3 for i in range(60)]
    bad = ["BUY!!! NOW!!! $$$ %d ### " % i * 8 for i in range(60)]
    docs = documents(spark, list(enumerate(good + bad)) + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(5000, 1), (1001, None)], "doc_id long, quality int")
    model = learn_quality(docs, labels, F.col("doc_id") % 2 == 0)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_score(model, F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(120)) and 0 <= scores[1000] == scores[1001] <= 1
    none = learn_quality(docs, labels.limit(0))
    assert docs.select(quality_score(none, F.col("text")).alias("s")).distinct().collect() == [(0.5,)]


def test_quality_learns_from_every_labelled_document(spark):
    """More labelled rows than one block of pairs holds, with one label much rarer."""
    size = len(text_features(None))
    rows = [(i, i % 100 == 0, [float(i % 100 == 0) + i % 7] + [float(i % (k + 2)) for k in range(1, size)]) for i in range(25_000)]
    measured = spark.createDataFrame(rows, "id long, good boolean, features array<double>")
    model = fit_ranking(measured)
    x = np.array([r[2] for r in rows])
    assert np.allclose(model.mean, x.mean(axis=0)) and np.allclose(model.scale, x.std(axis=0) + 1e-6)
    strengths = np.sort((x - model.mean) / model.scale @ model.weights)
    assert np.isclose(model.cut, strengths[24_749:24_751].mean()) and model.weights[0] > 0


def test_pair_weights_minimise_the_loss_of_all_pairs(spark):
    random = np.random.default_rng(1)
    blocks = [(random.normal(0.4, 1, (n, 3)), random.normal(0, 1, (m, 3))) for n, m in ((30, 5), (7, 40), (3, 0))]
    table = spark.createDataFrame([(u.ravel().tolist(), d.ravel().tolist()) for u, d in blocks], "up array<double>, down array<double>")
    pairs = np.concatenate([(u[:, None] - d[None]).reshape(-1, 3) for u, d in blocks])
    assert np.allclose(quality.fit_weights(table, 3), logistic.fit_weights(pairs, ridge=1e-3), atol=1e-6)


def test_grammar_scores_clauses():
    grammar = Grammar({"rotter": 2.0, "scoun*": 3.0})
    assert grammar.score_clause("what a rotter") == (2.0, 0.0)
    assert grammar.score_clause("you rotter") == (3.0, 0.0)
    assert grammar.score_clause("you are not a rotter") == (0.0, 2.0)
    assert grammar.score_clause("she said scoundrels") == (0.0, 3.0)
    assert grammar.score_clause("i will hurt you") == grammar.score_clause("you i will hurt") == (2.0, 0.0)
    assert grammar.score_clause("i will not hurt you") == (0.0, 0.5) and grammar.score_clause("they kill time") == (2.0, 0.0)
    assert grammar.score_clause("to kill time") == (0.0, 0.0) and grammar.score_clause("kill the rotter") == (2.0, 0.0)
    assert grammar.features("I will kill you.")[0] > 0 and grammar.features("Time to kill. You know.") == [0.0, 0.0, 0.0]
    assert grammar.features(None) == grammar.features("a carrotter grows. fine") == [0.0, 0.0, 0.0]
    assert grammar.features("He did not. Rotter!")[0] > 0


def test_toxicity_learns_insults(spark):
    own = [" ".join(end + "".join(chr(97 + int(c)) for c in str(i)) for end in ("ka", "lo", "mi", "nu")) for i in range(80)]
    rows = [(i, f"common words about {own[i]} and a rotter there") for i in range(40)]
    rows += [(100 + i, f"common words about {own[i]} and a garden there") for i in range(80)] + [(500, None), (501, "")]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows[:120]], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(documents(spark, rows), labels, F.col("doc_id") % 2 == 0).collect()}
    assert all((scores[i] >= 0.5) == (i < 100) for i, _ in rows)


def test_toxicity_reads_inflections_and_contractions():
    """Made-up sentences; "worthless" and "pathetic" stand for learned insults."""
    grammar = Grammar({"worthl*": 4.0, "pathet*": 5.0}, threat=4.5)
    threat = grammar.score_clause("i will kill you")
    assert threat == grammar.score_clause("she murders them") == (9.0, 0.0)
    for denied in ("i won't hurt you", "nobody hurts you", "you cannot beat them"):
        asserted, softened = grammar.score_clause(denied)
        assert asserted == 0 and softened > 0
    assert grammar.features("I won\u2019t hurt you") == grammar.features("I won't hurt you")
    # "path*" is not learned from "pathetic": it would hit "pathway".
    assert stems("pathetic", 3) == ["pathe*", "pathet*", "patheti*", "pathetic*"]


def test_language_backs_off_to_letters(spark):
    english, german = "the house and the garden are nice", "das haus und der garten sind schön"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(40)]
    docs = documents(spark, rows + [(100, "thehouse gardenand"), (101, "undhaus derschön"), (102, None), (103, "12 !?"), (104, "")])
    found = {r["doc_id"]: r for r in identify_language(docs, F.col("doc_id") < 30).collect()}
    assert [found[i]["lang_pred"] for i in (31, 32, 100, 101, 102, 103, 104)] == ["en", "de", "en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert identify_language(docs, F.lit(False)).select("lang_pred").distinct().collect() == [("und",)]


def test_a_rare_language_takes_no_texts_of_others(spark):
    """Made-up words: each language has its own consonants and 400 words, common ones more often."""
    random = np.random.default_rng(5)
    words = {lang: ["".join(c + v for c, v in zip(random.choice(list(letters), 3), random.choice(list("aeiou"), 3))) for _ in range(400)]
             for lang, letters in (("xa", "bdgklmn"), ("xb", "fhklprs"), ("xc", "klmtvwz"))}
    rows = [(i, " ".join(words[lang][int(400 * random.random() ** 3)] for _ in range(60)), lang)
            for i, lang in enumerate(["xa", "xb"] * 300 + ["xc"] * 12)]
    # The rare language is learned from two of its texts.
    found = identify_language(documents(spark, rows), (F.col("doc_id") < 500) | F.col("doc_id").isin(600, 601))
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {i: lang for i, _, lang in rows}


def test_languages_share_the_sample_evenly():
    assert even_shares({"a": 1_000_000, "b": 2000, "c": 10}, 1000, 1) == {"a": 495 / 1_000_000, "b": 495 / 2000, "c": 1.0}
    assert even_shares({"a": 1_000_000, "b": 300}, 100, 200) == {"a": 200 / 1_000_000, "b": 200 / 300}
    assert even_shares({"a": 5, "b": 7}, 100, 1) == {"a": 1.0, "b": 1.0} and even_shares({}, 100, 1) == {}


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sampled_pieces_decode_to_the_text(spark, model_file):
    odd = ["Hello  wörld\n▁x é\t  ", "😀 \ue000 \u0000", "a" * 700, "   ", "no-space" * 60_000]
    docs = documents(spark, list(enumerate(odd, 10)) + ODD)
    encoded = encode_texts(docs, model_file)
    assert encoded.where("lossless").count() == docs.count()
    decoded = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, model_file).collect()}
    assert [decoded[i] for i in range(10, 15)] == odd and decoded[1] is None and decoded[2] == ""
    again = {r["doc_id"]: r["pieces"] for r in encode_texts(docs.repartition(5), model_file).collect()}
    assert again == {r["doc_id"]: r["pieces"] for r in encoded.collect()}
    assert again != {r["doc_id"]: r["pieces"] for r in encode_texts(docs, model_file, seed=1).collect()}


def test_segmentations_follow_their_probabilities(model_file):
    with open(model_file, "rb") as file:
        lattice = PieceLattice(file.read())
    draws = 40_000
    ways: dict[tuple, int] = {}
    for pieces in lattice.sample([" there"] * draws, np.arange(draws, dtype=np.uint64)):
        ways[tuple(pieces)] = ways.get(tuple(pieces), 0) + 1
    logs = {int(i): s for _, ids, scores, _, _ in lattice.tables.values() for i, s in zip(ids, scores)}
    best = sorted(ways, key=ways.get)[-2:]
    expected = np.exp(sum(logs[i] for i in best[0]) - sum(logs[i] for i in best[1]))
    assert abs(ways[best[0]] / ways[best[1]] - expected) < 0.05
    assert all(re.fullmatch(" there", lattice.decode(np.array(w))) for w in ways)


def test_number_signs_are_no_letters(spark):
    docs = documents(spark, [(i, "das haus", "de") for i in range(10)] + [(20, "²"), (21, "½ ¾ ①"), (22, "haus²")])
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, F.col("doc_id") < 10).collect()}
    assert (found[20], found[21], found[22]) == ("und", "und", "de")


def test_samples_of_huge_tables_are_not_empty(spark):
    """The table is small, but said to have 10^12 rows, of which as many are wanted as give a tenth or a 10^-9th."""
    rows = spark.range(100_000)
    assert 9_000 < sampled(rows, F.col("id"), 10 ** 11, 10 ** 12).count() < 11_000
    share = sampled(rows, F.col("id"), 8_000, 10 ** 13)._jdf.queryExecution().optimizedPlan().toString()
    assert "< 7205759" in share  # 2^53 values times the share


def test_removals_keep_columns_named_like_their_own(spark):
    names = ["_at", "_hits", "_doc", "doc", "version", "hash", "hits", "places", "row", "own"]
    docs = spark.createDataFrame([(i, ITEM if i == 3 else f"text {i}\nshared", f"s{i}") for i in range(12)], "doc_id long, text string, source string")
    docs = docs.withColumns({n: F.lit(n) for n in names})
    bench = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    for left, rows in ((remove_wide_lines(docs), 12), (remove_contaminated(docs, bench), 11), (remove_contaminated(docs, bench, spans=True), 12),
                       (simhash_dedup.remove_near_duplicates(docs, distance=0), 12)):
        assert left.count() == rows and all(left.where(F.col(n) == n).count() == rows for n in names)
