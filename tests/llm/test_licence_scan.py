"""Licence scans against plain searches, on made-up texts."""

import random

from marketfin.llm.licence_scan import LEAST, LicenceAutomaton, scan_licences, split_words
from marketfin.llm.licence_texts import PHRASES, TEMPLATES

DOCS = "doc_id long, text string, id string, score string, n_words string"


def plain_pieces(words, template):
    """Every maximal run of words that the text and the template share, by trying all pairs of places."""
    found = set()
    for i in range(len(words)):
        for j in range(len(template)):
            if words[i] == template[j] and not (i and j and words[i - 1] == template[j - 1]):
                size = 0
                while i + size < len(words) and j + size < len(template) and words[i + size] == template[j + size]:
                    size += 1
                if size >= LEAST:
                    found.add((i, j, size))
    return found


def test_pieces_and_phrases_equal_a_plain_search():
    pick = random.Random(3)
    for turn in range(150):
        letters = "abcd"[:2 + turn % 3]
        templates = [("t", " ".join(pick.choices(letters, k=pick.randint(3, 12)))) for _ in range(3)]
        phrases = tuple({" ".join(pick.choices(letters, k=pick.randint(2, 4))): "p" for _ in range(3)}.items())
        machine = LicenceAutomaton(phrases, tuple(templates))
        words = split_words(" ".join(pick.choices(letters + "x", k=40)))
        places, pieces = machine.read(words)
        for number, (_, text) in enumerate(templates):
            got = [(p.start, p.at, p.size) for p in pieces if p.template == number]
            assert len(got) == len(set(got)) and set(got) == plain_pieces(words, split_words(text))
        assert sorted(places) == sorted(
            (p, i) for p, (phrase, _) in enumerate(phrases) for i in range(len(words))
            if words[i:i + len(phrase.split())] == split_words(phrase))


def test_edited_licence_texts_are_found(spark):
    text = dict(TEMPLATES)
    mit = next(t for label, t in TEMPLATES if label == "mit" and len(t) > 500)
    rows = [
        (1, "Some words first. " + mit + " more words"),
        (2, "x " * 40 + mit.replace("Software", "Program").upper()),
        (3, "Released under the MIT license. CC-BY-NC 4.0, CC BY!"),
        (4, "the rights to use and copy words without any warranty are a plain subject"),
        (5, None), (6, ""), (7, " \n.;"), (None, "All rights reserved"), (8, "cc by"), (8, "cc by"),
        (9, "General Public License " * 20_000), (10, text["apache"]),
    ]
    frame = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)
    found = {}
    for r in scan_licences(frame).collect():
        found.setdefault(r["doc_id"], []).append(r)
    assert sum(map(len, found.values())) == len(rows) and len(found[8]) == 2
    one = found[1][0]
    assert [(s["label"], s["start"], s["stop"], s["share"]) for s in one["spans"]] == [("mit", 3, 3 + len(split_words(mit)), 1.0)]
    assert [s["label"] for s in found[2][0]["spans"]] == ["mit"] and 0.75 <= found[2][0]["spans"][0]["share"] < 1
    assert {s["label"] for s in found[3][0]["spans"]} == {"mit", "cc-by-nc"}
    assert [(p["label"], p["start"]) for p in found[3][0]["phrases"]] == [("cc-by", 5), ("cc-by", 10)]
    assert found[4][0]["spans"] == [] and 0 < found[4][0]["score"] < 0.75
    assert all(found[i][0]["n_words"] == 0 == found[i][0]["score"] for i in (5, 6, 7))
    assert [p["label"] for p in found[None][0]["phrases"]] == ["reserved"] and found[None][0]["score"] == 1
    assert (found[9][0]["n_words"], len(found[9][0]["phrases"])) == (60_000, 20_000)
    assert "apache" in {s["label"] for s in found[10][0]["spans"]}
    assert scan_licences(frame.limit(0)).count() == 0


def test_base_phrases_keep_their_labels():
    assert PHRASES == {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
