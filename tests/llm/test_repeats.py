"""Removal of repeated passages and line runs from small corpora."""

import random

from plumline.llm import line_chunks, repeats

SCHEMA = "doc_id long, text string, digest string, n_chars long"
# Made-up words; the seed keeps lines the same in every run.
RNG = random.Random(6)


def line(n):
    return " ".join("".join(RNG.choices("abcdefgh", k=5)) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in texts], SCHEMA)


def test_repeated_passages_go_and_offsets_stay(spark):
    shared, short = line(60), line(5)
    texts = {1: f"{line(30)}\n{shared}\n{short}", 2: f"é {short}\n{shared.upper()}\n{line(25)}",
             3: f"{short}\n{line(40)}", 4: shared, 5: None, 6: ""}
    got = {r.doc_id: r for r in repeats.without_repeats(table(spark, texts.items())).collect()}
    assert got[1].text == texts[1] and got[3].text == texts[3]
    head, _, tail = texts[2].split("\n")
    assert got[2].text == f"{head}\n{tail}" and got[4].text == ""
    assert got[5].text == got[6].text == "" and len(got) == 6
    span = got[2].removed[0]
    assert texts[2][span.start:span.stop] == shared.upper() + "\n" and span.first_doc_id == 1


def test_repeated_passages_of_short_lines_go_whole(spark):
    verses = [[line(RNG.randint(3, 9)) for _ in range(12)] for _ in range(8)]
    verses.append([line(4), line(30), "", line(4), line(30), line(4)])
    texts = {k: "\n".join([line(8), *v, line(8)]) for k, v in enumerate(verses)}
    again = {100 + k: [line(8), *v, line(8)] for k, v in enumerate(verses)}
    heading = f"{line(30)}\n{verses[0][0]}\n{line(30)}"
    df = table(spark, [*texts.items(), *((k, "\n".join(x)) for k, x in again.items()), (200, heading)])
    got = {r.doc_id: r for r in repeats.without_repeats(df).collect()}
    assert {k: r.text for k, r in got.items()} == texts | {200: heading} | {
        k: f"{x[0]}\n{x[-1]}" for k, x in again.items()}
    spans = got[100].removed
    assert {s.first_doc_id for s in spans} == {0} and len(spans) == got[100].n_removed
    assert all(a.stop <= b.start for a, b in zip(spans, spans[1:]))


def test_passages_inside_long_lines_go_and_match_brute_force(spark):
    passages = [line(60).split() for _ in range(40)]
    texts = {k: f"{line(90)} {' '.join(p)} {line(70)}" for k, p in enumerate(passages)}
    texts |= {50 + k: f"é {line(80 + k)} {'  '.join(p).upper()} {line(50)}"
              for k, p in enumerate(passages)}
    got = {r.doc_id: r for r in repeats.without_repeats(table(spark, texts.items())).collect()}
    seen: set[tuple] = set()
    cut = whole = 0
    for k, text in texts.items():
        words = text.lower().split()
        fives = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {w for five in fives if five in seen for w in five}
        seen.update(fives)
        left = got[k].text.lower().split()
        # Only words of passages that stand earlier may go.
        assert set(words) - set(left) <= repeated
        assert (left == words) == (not got[k].removed)
        cut += len(words) - len(left)
        whole += len(repeated)
    # A passage loses the parts of its first and last pieces, and a few have too few pieces.
    assert 2300 < whole <= 40 * 60
    assert sum(bool(r.removed) for r in got.values()) >= 34 and cut > 0.6 * whole


def test_repeated_line_runs_go(spark):
    block = [line(6) for _ in range(40)]
    texts = {k: "\n".join([line(4) for _ in range(k)] + block + [line(3)]) for k in range(1, 6)}
    texts |= {7: block[0], 8: None, 9: "", 10: "\n\n\n\n", 11: "\n\n\n\n"}
    df = table(spark, texts.items())
    out = line_chunks.without_repeated_lines(df)
    got = {r.doc_id: r for r in out.collect()}
    assert out.columns == [*SCHEMA.split()[::2], "removed_lines"]
    assert len(got) == len(texts)
    for k in (1, 7, 8, 9, 10, 11):
        assert got[k].text == texts[k] and got[k].removed_lines == 0
    for k in range(2, 6):
        own = texts[k].split("\n")
        left = got[k].text.split("\n")
        assert got[k].removed_lines == len(own) - len(left) >= 25
        assert [x for x in own if x not in block] == [x for x in left if x not in block]
        assert got[k].n_chars == len(got[k].text)


def test_short_line_runs_go_whole(spark):
    runs = [[line(9) for _ in range(n)] for n in (2, 3, 4, 5, 6) for _ in range(6)]
    runs.append([line(9), "", line(9), line(9)])
    texts = {k: "\n".join([line(7), *run, line(7)]) for k, run in enumerate(runs)}
    again = {100 + k: [line(7), *run, line(7)] for k, run in enumerate(runs)}
    alone = f"{line(7)}\n{runs[0][0]}\n{line(7)}"
    overlapping = "\n".join([line(7)] * 3)
    df = table(spark, [*texts.items(), *((k, "\n".join(x)) for k, x in again.items()),
                       (200, alone), (201, overlapping)])
    got = {r.doc_id: r.text for r in line_chunks.without_repeated_lines(df).collect()}
    assert got == texts | {k: f"{x[0]}\n{x[-1]}" for k, x in again.items()} | {
        200: alone, 201: overlapping}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "\n".join(line(30) for _ in range(9))
    df = table(spark, [(1, text), (1, text), (None, text), (None, None)])
    for once in (repeats.without_repeats, line_chunks.without_repeated_lines):
        assert once(df).count() == 4
        assert once(df.limit(0)).count() == 0
