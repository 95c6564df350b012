from emolens.llm import line_dedup


def slow_removal(texts, size=3):
    """Texts in order of their ids, without the lines of windows that came before."""
    seen, found = {}, []
    for place, (number, text) in enumerate(sorted(texts, key=lambda row: (row[0] is not None, row[0] or 0))):
        lines = (text or "").split("\n")
        covered = set()
        for n in range(1, size + 1):
            for at in range(len(lines) - n + 1):
                window = tuple(lines[at : at + n])
                if n < size and len(" ".join(window).split()) <= 50:
                    continue
                first_text, first_at = seen.setdefault(window, (place, at))
                if first_text != place or at >= first_at + n:
                    covered.update(range(at, at + n))
        rest = "\n".join(line for at, line in enumerate(lines) if at not in covered)
        found.append((number, None if text is None else rest, len(covered)))
    return found


def test_later_windows_go(documents):
    texts = [
        (1, "a\nb\nc\nd"),
        (2, "x\nb\nc\nd\ny"),
        (3, "a\nb\nc\nd\ne\nb\nc\nd"),
        (4, "a\nb"),
        (5, "a\nb"),
        (6, None),
        (7, ""),
        (8, "same\n" * 6),
        (None, "x\nb\nc"),
        (9, "ü\n\n\n\nü"),
        (10, "line\n" * 20_000),
    ]
    found = line_dedup.drop_repeated_lines(documents(texts)).collect()
    assert sorted(((row.doc_id, row.text, row.n_removed) for row in found), key=repr) == sorted(slow_removal(texts), key=repr)
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0


def test_first_occurrences_of_equal_lines_stay(documents):
    texts = [(1, "a\n\n\n\n\n\nb"), (2, "|\n|\n|\n|"), (3, "x\n|\n|\n|"), (4, "r\ns\nr\ns\nr\nt")]
    found = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert found == {**dict(texts), 3: "x"}


def test_long_passages_of_one_or_two_lines_go(documents):
    long, half, short = "word " * 51, "half " * 26, "few " * 50
    texts = [(1, f"a\n{long}\nb\n{half}\n{half}\nc\n{short}\nd"), (2, f"e\n{long}\nf"), (3, f"{half}\n{half}\ng"), (4, f"{short}\nh"), (5, long)]
    found = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert found == {1: texts[0][1], 2: "e\nf", 3: "g", 4: texts[3][1], 5: ""}


def test_repeated_rows_stay_alike(documents):
    texts = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (2, "e\nf\ng")]
    found = sorted((row.doc_id, row.text) for row in line_dedup.drop_repeated_lines(documents(texts)).collect())
    assert found == [(1, "a\nb\nc"), (2, "d"), (2, "d"), (2, "e\nf\ng")]


def test_sample_tables(spark, sf_small):
    texts = [(row.doc_id, row.text) for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    found = line_dedup.deduplicated_lines(spark, sf_small).collect()
    assert sorted((row.doc_id, row.text, row.n_removed) for row in found) == sorted(slow_removal(texts))
