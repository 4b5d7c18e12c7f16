import random
import re

from corpus_rows import documents, sentence
from tractscope.llm.license_scan import scan_licenses
from tractscope.llm.license_texts import NOTICES, PHRASES

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def base(text):
    w, found = words(text), []
    for label, phrase in PHRASES:
        p = phrase.split()
        found += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
    return len(w), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({x[1] for x in found}))


def test_phrases_match_word_search_and_notices_allow_edits(spark):
    rng = random.Random(3)
    notice = dict(NOTICES)["isc"]
    edited = notice.replace("for any purpose", "for every single purpose")
    texts = [None, "", "!!", "under the MIT license", "Under the mit-License, under the mit license. CC BY-NC 4.0", "cc by nc by nc cc by nc",
             sentence(rng, 30) + " Apache License, Version 2.0 " + sentence(rng, 9), notice, edited, " ".join(notice.split()[:12]),
             "under the\u212amit license", sentence(rng, 50_000) + " under the mit license", "under the MIT license"]
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert tuple(got[i])[1:6] == base(t), t and t[:80]
        assert set(filter(None, base(t)[4].split(","))) <= set(got[i]["labels"].split(","))
    assert got[7]["labels"] == got[8]["labels"] == "isc" and got[9]["labels"] == ""
    assert got[7]["score"] == 1 and 0.8 <= got[8]["score"] < 1 and got[0]["score"] == 0


def test_notices_with_several_edits_or_in_a_row(spark):
    mit = dict(NOTICES)["mit"].split()
    edited = list(mit)
    for at in (120, 80, 40):
        edited[at:at] = ["three", "more", "words"]
    short = next((label, text) for label, text in NOTICES if text.lower().startswith("all rights reserved"))
    texts = [" ".join(edited), " ".join([*edited, *edited, *mit]), " ".join([short[1]] * 5), " ".join(mit[:len(mit) // 2] * 3)]
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert got[0]["labels"] == "mit" and 0.8 <= got[0]["score"] < 1
    assert got[1]["labels"] == "mit" and got[1]["score"] == 1
    assert got[2]["labels"] == short[0] and got[2]["score"] == 1
    assert got[3]["labels"] == ""


def test_each_notice_gets_its_own_label_only(spark):
    unlisted = "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"
    texts = [text for _, text in NOTICES] + [unlisted, "licensed under the GNU General Public License, version 9"]
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(NOTICES))] == [(label, 1.0) for label, _ in NOTICES]
    assert got[len(NOTICES)] == got[len(NOTICES) + 1] == ("", 0.0)


def test_place_of_an_edited_notice_plays_no_part(spark):
    notice = dict(NOTICES)["mit"].split()
    notice[30:30] = ["inserted"] * 28
    texts = [" ".join([f"w{k}" for k in range(n)] + notice) for n in range(101)]
    got = {(r["labels"], r["score"]) for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(got) == 1 and got.pop()[0] == "mit"


def test_empty_table(spark):
    assert scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0
