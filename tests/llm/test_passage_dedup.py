"""Passages that repeat across documents are cut from all but the first."""

from __future__ import annotations

import random

from ledgerlens.llm.passage_dedup import remove_repeated_passages

PASSAGE = " ".join(f"Shared{i} words stand here in one sentence." for i in range(12))


def test_later_copies_go(spark):
    """Documents made up for the test: one passage as a line, in mid-line, and with other case and spacing."""
    own = [" ".join(f"own{d}x{i}" for i in range(30)) + "." for d in range(5)]
    texts = [own[0] + "\n" + PASSAGE + "\n" + own[0][::-1], own[1] + " " + PASSAGE + " the end.",
             PASSAGE.upper().replace(" ", "  ") + "\n" + own[2], own[3] + "\nok. ok.", own[4] + "\nok. ok."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert [got[i]["text"] for i in range(5)] == [texts[0], own[1] + " the end.", own[2], texts[3], texts[4]]
    a, b = got[1]["removed"][0]
    assert texts[1][a:b].strip() == PASSAGE
    assert got[2]["removed"][0][0] == 0


def test_passages_inside_long_sentences(spark):
    """Documents made up for the test: text without any stop, with blanks between words and without."""
    rng = random.Random(5)
    for blank, letters, length in ((" ", None, 60), ("", range(0x4E00, 0x5E00), 120)):
        def some(n):
            return blank.join(chr(rng.choice(letters)) if letters else f"w{rng.randrange(10**6)}" for _ in range(n))
        shared = [some(length) for _ in range(40)]
        texts = [blank.join([some(37), x, some(23)]) for x in shared] + [blank.join([some(11), x, some(41)]) for x in shared]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
        assert all(got[i]["text"] == texts[i] for i in range(40))
        for i, passage in enumerate(shared, 40):
            assert got[i]["removed"], passage
            assert all(texts[i][a:b].strip() in passage for a, b in got[i]["removed"])


def test_agrees_with_comparing_all_windows(spark):
    """Documents made up for the test, compared word by word with all earlier ones."""
    rng = random.Random(11)

    def sentences(words):
        out = []
        while len(out) < words:
            out += [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(4, 30))]
            out[-1] += "."
        return out

    pool = [sentences(60) for _ in range(10)]
    docs = [sum((rng.choice(pool) if rng.random() < 0.4 else sentences(rng.randint(5, 60)) for _ in range(5)), []) for _ in range(50)]
    rows = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = {r["doc_id"]: r["removed"] for r in remove_repeated_passages(rows).collect()}

    seen, repeated, removed, wrong = set(), 0, 0, 0
    for i, words in enumerate(docs):
        marked = set()
        for at in range(len(words) - 9):
            window = tuple(words[at:at + 10])
            if window in seen:
                marked.update(range(at, at + 10))
            seen.add(window)
        start = 0
        for k, word in enumerate(words):
            cut = any(a <= start < b for a, b in got[i])
            repeated, removed, wrong = repeated + (k in marked), removed + (cut and k in marked), wrong + (cut and k not in marked)
            start += len(word) + 1
    assert repeated > 2000 and removed > 0.9 * repeated and wrong == 0


def test_common_phrases_stay(spark):
    """Sentences made up for the test of phrases that also stand elsewhere, each in other company."""
    phrases = [" ".join(f"p{k}x{i}" for i in range(6)) for k in range(61)]
    texts = [" ".join(phrases[k * step % 61] for k in range(12)) for step in range(1, 21)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in sorted(remove_repeated_passages(docs).collect())] == texts


def test_odd_rows(odd_docs):
    got = remove_repeated_passages(odd_docs).collect()
    before = {(r["doc_id"], r["text"]) for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    assert sum((r["doc_id"], r["text"]) in before for r in got) >= len(got) - 2  # NULL turns into empty
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_kept_and_removed_make_up_the_original(spark, tiny_dir, texts):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text")
    cut = 0
    for row in remove_repeated_passages(docs).collect():
        text, at, kept = texts[row["doc_id"]], 0, []
        for a, b in row["removed"]:
            kept.append(text[at:a])
            at, cut = b, cut + 1
        assert "".join(kept) + text[at:] == row["text"]
    assert cut
