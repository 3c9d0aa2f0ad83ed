import random
import re
from collections import Counter, defaultdict

from cataloglab.llm.line_templates import drop_recurring_lines


def run(spark, rows, schema="doc_id bigint, text string"):
    found = drop_recurring_lines(spark.createDataFrame(rows, schema)).collect()
    return {(r["doc_id"], r["text"], r["n_dropped"]) for r in found}


def test_recurring_templates_stay_in_the_first_document_only(spark):
    rows = [(3, "Page 3 of 10 in this report\nthe small river runs north of town today"),
            (1, "Page 1 of 10 in this report\nshort line\nnobody had seen the old tower since winter"),
            (2, "short line\nPage 77 of 2,000 in this report\nPage 78 of 2,000 in this report")]
    assert run(spark, rows) == {
        (1, rows[1][1], 0), (2, "", 3), (3, "the small river runs north of town today", 1)}


def test_lines_of_any_length_recur(spark):
    rows = [(1, "All rights reserved.\n\n12\nMenu"), (2, "All rights reserved.\n\n34\nHome"), (3, "Menu")]
    assert run(spark, rows) == {(1, rows[0][1], 0), (2, "\n34\nHome", 1), (3, "", 1)}


def test_several_fields_may_vary(spark):
    line = "All rights reserved by the {} company and its partners , for {} everywhere and forever"
    rows = [(1, line.format("Alpha", "use")), (2, line.format("Beta", "use")), (3, line.format("Gamma", "sale"))]
    assert run(spark, rows) == {(1, rows[0][1], 0), (2, "", 1), (3, "", 1)}
    line = "Posted by {} in the {} section"
    rows = [(1, line.format("Alice", "travel")), (2, line.format("Bob", "travel")), (3, line.format("Carol", "food")),
            (4, "Posted by mistake on a rainy day")]
    assert run(spark, rows) == {(1, rows[0][1], 0), (2, "", 1), (3, "", 1), (4, rows[3][1], 0)}


def test_one_rule_for_lines_of_every_length(spark):
    rows = [(i, f"Posted by {name}") for i, name in enumerate("ABC")]
    assert {n for _, _, n in run(spark, rows[:2])} == {0}
    assert sorted(n for _, _, n in run(spark, rows)) == [0, 1, 1]


def test_original_lines_built_alike_stay(spark):
    # Made-up lines: two sentences, two rows of a table, two news items, two years.
    pairs = [("It was a good film with a great cast", "It was a bad film with a weak cast"),
             ("| Anna | Berlin | 12 | yes |", "| Ben | Paris | 30 | no |"),
             ("The council approved the new bridge on Monday", "The council approved the old budget on Friday"),
             ("In 1990 the family moved to the coast", "In 1991 the family moved to the coast")]
    rows = [(side, "\n".join(p[side] for p in pairs)) for side in (0, 1)]
    assert run(spark, rows) == {(i, t, 0) for i, t in rows}
    # Nor are rows of one table alike for their bars and numbers.
    rows = [(i, f"| {name} | {i} | {i * 7} |") for i, name in enumerate(("Anna", "Ben", "Cleo", "Anna"))]
    assert run(spark, rows) == {(i, t, 0) for i, t in rows}


def plain(rows):
    """The same rule, walked through line by line."""
    lines = [(doc, at, " ".join(re.split(r"[ \t\r\f\v]+", line.strip(" \t\r\f\v"))))
             for doc, text in rows for at, line in enumerate((text or "").split("\n"))]
    first, leaves, drop = {}, defaultdict(set), {}
    for doc, _, line in lines:
        if line:
            first[line] = min(doc, first.get(line, doc))
            tokens = ["<*>" if re.search("[0-9]", t) else t for t in line.split(" ")]
            leaves[len(tokens), tuple(tokens[:2])].add((line, tuple(tokens)))
            drop[line] = first[line]
    for leaf in leaves.values():
        often = Counter(pair for _, tokens in leaf for pair in enumerate(tokens))
        templates = defaultdict(set)
        for line, tokens in leaf:
            words = [(-often[at, t], at, t) for at, t in enumerate(tokens) if t != "<*>" and re.search(r"[^\W\d_]", t)]
            fixed = len(words) - len(words) // 3
            if words and 2 * fixed >= len(words) + tokens.count("<*>"):
                varied = {at for _, at, _ in sorted(words)[fixed:]}
                templates[tuple((at, t) for at, t in enumerate(tokens) if at not in varied)].add(line)
        for same in templates.values():
            if len({first[line] for line in same}) >= 3:
                for line in same:
                    drop[line] = min(first[x] for x in same)
    gone = {(doc, at) for doc, at, line in lines if line and drop[line] < doc}
    return {(doc, None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if (doc, at) not in gone),
             sum(d == doc for d, _ in gone)) for doc, text in rows}


def test_equals_a_plain_walk_over_all_lines(spark):
    rng = random.Random(8)
    words = ["the", "by", "in", "news", "|", "-", "42", "page", "3rd", "of", "Anna", "Bob"]
    lines = [" ".join(rng.choices(words, weights=[9, 5, 5, 3, 2, 1, 3, 2, 1, 2, 1, 1], k=rng.randrange(1, 8))) for _ in range(400)]
    lines += [f"Posted by {a} in the {b} section" for a in words for b in words[:5]] + ["", "  ", "\tpage  of\r"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(0, 9)))) for i in range(200)] + [(200, None)]
    want = plain(rows)
    assert sum(n for *_, n in want) > 200 and run(spark, rows) == want


def test_columns_of_any_name_stay(spark):
    rows = [(1, "Menu", 1, 2, 3, 4, 5), (2, "Menu\nown words", 1, 2, 3, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lines int, doc int, print int, x int, places int")
    found = drop_recurring_lines(docs)
    assert found.columns == [*docs.columns, "n_dropped"]
    assert sorted(map(tuple, found.collect())) == [(*rows[0], 0), (2, "own words", 1, 2, 3, 4, 5, 1)]


def test_odd_rows(spark):
    long = "\n".join(f"{'w' * (i % 50)} line {i} has its own words " + "x" * i for i in range(300))
    rows = [(None, "a line that recurs in other documents too", 5), (None, "a line that recurs in other documents too", 5),
            (4, "a line that recurs in other documents too\n", 5), (5, None, None), (6, "", None), (7, long, 1), (8, "y" * 100_000, 1)]
    found = run(spark, rows, "doc_id bigint, text string, n_dropped int")
    assert (4, "", 1) in found and (5, None, 0) in found and (6, "", 0) in found
    assert (None, rows[0][1], 0) in found and (8, "y" * 100_000, 0) in found
    assert drop_recurring_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
