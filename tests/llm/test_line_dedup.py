"""Tests for template-based line deduplication on synthetic documents. Names and addresses are fictitious."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

from cellwear.llm.line_dedup import LineDedupSettings, drop_recurring_lines
from cellwear.llm.queries import texts_without_recurring_lines
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_extra_columns,
    words,
)
from tests.support import read_stored_rows


def test_drops_templated_lines_and_keeps_prose(spark):
    names = words(40, "names")
    towns = words(7, "towns")
    passage = generate_prose(70, "passage")
    content_lines, rows = {}, []
    for doc_id in range(40):
        # These prose lines share a template's token count and prefix, and outnumber its instances.
        similar_lines = [
            f"Posted by {' '.join(words(7, (doc_id, i)))}" for i in range(3)
        ]
        content_lines[doc_id] = [
            generate_prose(30, doc_id),
            "",
            *similar_lines,
            f"{doc_id} {doc_id + 1} 3.5",
            *["Only a few."] * (doc_id < 4),
        ]
        recurring = [
            f"Page {doc_id} of 40, write to user{doc_id}@example.org",
            f"Posted by {names[doc_id]} from {towns[doc_id % 7]} in the open forum",
            " All  rights\treserved.\r" if doc_id % 2 else "All rights reserved.",
            passage,
        ]
        rows.append(
            (
                doc_id,
                "\n".join([*recurring[:2], *content_lines[doc_id], *recurring[2:]]),
            )
        )
    documents = make_documents_df(spark, rows).repartition(5)

    keep_first_result = collect_by_id(drop_recurring_lines(documents))
    drop_all_result = collect_by_id(
        drop_recurring_lines(documents, LineDedupSettings(keep_first=False))
    )

    expected = {doc_id: "\n".join(lines) for doc_id, lines in content_lines.items()}
    assert {doc_id: row.text for doc_id, row in drop_all_result.items()} == expected
    assert {
        doc_id: row.text for doc_id, row in keep_first_result.items()
    } == expected | dict(rows[:1])
    assert keep_first_result[9].dropped_lines == [0, 1, 8, 9]


def test_deduplicates_long_lines_repeated_in_at_least_two_documents(spark):
    long_line = generate_prose(20, "long")
    short_line = generate_prose(19, "short")
    unique_line = generate_prose(60, "own")
    first_text = f"{long_line}\n{short_line}\n{short_line} 1"
    texts = {
        1: first_text,
        2: f"{unique_line}\n {long_line}\r\n{short_line}\n{short_line} 2\n{unique_line}",
        3: first_text,
    }
    documents = make_documents_df(spark, list(texts.items()))

    def get_dropped_lines(**settings):
        cleaned = drop_recurring_lines(documents, LineDedupSettings(**settings))
        return {row.doc_id: row.dropped_lines for row in cleaned.collect()}

    assert get_dropped_lines() == {1: [], 2: [1], 3: [0, 2]}
    assert get_dropped_lines(spare_copies=True) == {1: [], 2: [1], 3: []}
    assert get_dropped_lines(keep_first=False) == {1: [0, 2], 2: [1], 3: [0, 2]}


def test_keeps_unique_text_in_unsegmented_scripts_and_after_common_prefix(
    spark, capsys
):
    unique_texts, rows = {}, []
    for doc_id in range(8):
        han, thai = (
            "".join(words(16, doc_id, alphabet))
            for alphabet in ("天地人山水火木金土日月", "กขคงจฉชซญ")
        )
        url = f"https://example.org/{'-'.join(words(9, doc_id))}"
        unique_texts[doc_id] = (
            f"记者 {han}2024年{han}\nข่าว {thai}25{thai}\n本报 记者 报道 {han}\nSee {url}"
        )
        rows.append((doc_id, f"{unique_texts[doc_id]}\n第{doc_id}页，共40页"))

    cleaned = drop_recurring_lines(
        make_documents_df(spark, rows), LineDedupSettings(keep_first=False)
    )

    assert {row.doc_id: row.text for row in cleaned.collect()} == unique_texts
    cleaned.explain()
    assert not re.search("Python|InArrow|InPandas", capsys.readouterr().out)


def reference_dropped_lines(texts):
    """Find lines to drop using a pure-Python template tree. Assumes short lines of mostly constant tokens."""
    lines = [
        (
            doc_id,
            line_no,
            tuple(
                "<*>" if re.search(r"[\d@/]", token) else token
                for token in line.split()
            ),
        )
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    ]
    branches = defaultdict(list)
    for _, _, pattern in lines:
        for start, end in set(
            pairwise(2 + (len(pattern) - 2) * part // 4 for part in range(5))
        ):
            branches[len(pattern), pattern[:2], start, pattern[start:end]].append(
                pattern
            )
    templates = {}
    for patterns in sorted(branches.values(), key=len):
        field_counts = Counter(
            field for pattern in patterns for field in enumerate(pattern)
        )
        constant_fields = frozenset(
            field for field, count in field_counts.items() if 2 * count > len(patterns)
        )
        if len(patterns) >= 5 and len(set(patterns)) > 1:
            matching = (
                pattern
                for pattern in patterns
                if len(constant_fields.intersection(enumerate(pattern))) / len(pattern)
                >= 0.7
            )
            templates |= {
                pattern: (len(pattern), constant_fields) for pattern in matching
            }
    doc_ids_by_template = defaultdict(set)
    for doc_id, _, pattern in lines:
        doc_ids_by_template[templates.get(pattern, pattern)].add(doc_id)
    lines_with_doc_ids = (
        (doc_id, line_no, doc_ids_by_template[templates.get(pattern, pattern)])
        for doc_id, line_no, pattern in lines
    )
    return {
        (doc_id, line_no)
        for doc_id, line_no, ids in lines_with_doc_ids
        if len(ids) >= 5 and doc_id > min(ids)
    }


def test_dropped_lines_match_reference_on_random_input(spark):
    rng = random.Random(3)
    templates = [
        ["Same", "start", *words(rng.randint(6, 12), seed)] for seed in range(40)
    ]

    def generate_line():
        tokens = list(templates[int(rng.random() ** 2 * len(templates))])
        for pos in rng.sample(range(len(tokens)), rng.randint(0, 4)):
            tokens[pos] = rng.choice([str(rng.randrange(99)), *words(3, rng.random())])
        return " ".join(tokens)

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(6)) for doc_id in range(80)
    }

    cleaned = drop_recurring_lines(
        make_documents_df(spark, list(texts.items()))
    ).collect()

    dropped = {
        (row.doc_id, line_no) for row in cleaned for line_no in row.dropped_lines
    }
    assert dropped == reference_dropped_lines(texts) and 100 < len(dropped) < 400


def test_handles_edge_case_rows(spark):
    long_doc_lines = [generate_prose(6, seed) for seed in range(20_000)]
    cases = [
        (1, "Footer\nFooter", "Footer\nFooter"),
        (2, "Footer", ""),
        (3, "\nFooter\n \nbody\n", "\n \nbody\n"),
        (4, "\nFooter\n".join(long_doc_lines), "\n".join(long_doc_lines)),
        (4, "reused id\nFooter", "reused id"),
        (None, "Footer\nno id", "no id"),
        (5, None, None),
        (6, "", ""),
        (7, "again\n" * 9, "again\n" * 9),
        *[(8, "sent often\nFooter", "sent often")] * 6,
    ]
    conflicting_columns = ("dropped_lines", "copied_share", "id", "line", "a.b")
    documents = with_extra_columns(
        make_documents_df(spark, [case[:2] for case in cases]), *conflicting_columns
    )

    result = drop_recurring_lines(documents)

    assert result.columns == documents.columns
    assert sorted((row[:2] for row in result.collect()), key=str) == sorted(
        (case[::2] for case in cases), key=str
    )
    assert result.where("length(text) > 1000").count() == 1
    assert drop_recurring_lines(documents.limit(0)).isEmpty()


def test_deduplicates_frequent_lines_and_keeps_rare_lines_in_stored_documents(
    spark, small_dir
):
    input_lines = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_stored_rows(small_dir, "documents")
    }
    doc_ids_by_line = {}
    for doc_id, lines in input_lines.items():
        for line in filter(str.strip, lines):
            doc_ids_by_line.setdefault(line, set()).add(doc_id)

    output_lines = {
        row.doc_id: row.text.split("\n")
        for row in texts_without_recurring_lines(spark, small_dir).collect()
    }

    retained_ids_by_line = {
        line: {doc_id for doc_id in ids if line in output_lines[doc_id]}
        for line, ids in doc_ids_by_line.items()
    }
    recurring = {
        line
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= (2 if len(line.split()) >= 20 else 5)
    }
    assert all(
        retained_ids_by_line[line] <= {min(doc_ids_by_line[line])} for line in recurring
    )
    rare_line_retained = [
        retained_ids_by_line[line] == ids
        for line, ids in doc_ids_by_line.items()
        if line not in recurring
    ]
    assert sum(rare_line_retained) > 0.995 * len(rare_line_retained)
