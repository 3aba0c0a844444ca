"""Tests for language identification on synthetic languages."""

from deskmart.llm.language import identify_language, train_dictionaries
from tests.llm.corpora import collect_sorted_by_id, make_documents, generate_text

SYLLABLES = {
    "aa": "ba ke di lo mu na re si",
    "bb": "schu pf ein öl tz ach ber",
    "cc": "да не мо жет бы ть ли",
}


def train_sample_dictionaries(spark, **sample_limits):
    rows = [
        (generate_text(seed, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rows += [
        (None, "dd"),
        ("12 34", "dd"),
        ("no language", None),
        ("undetermined", "und"),
        *[rows[0]] * 100,
    ]
    return train_dictionaries(
        spark.createDataFrame(rows, "text string, lang string"), **sample_limits
    )


def test_identifies_language_of_unseen_text_regardless_of_length_or_case(spark):
    cases = [
        (lang, generate_text(size, size, syllables))
        for lang, syllables in SYLLABLES.items()
        for size in (6, 50, 9000)
    ]
    cases += [(lang, text.upper().replace(" ", "!! ")) for lang, text in cases]
    cases.append(
        (
            "bb",
            f"{generate_text(98, 300, SYLLABLES['aa'])} {generate_text(99, 3000, SYLLABLES['bb'])}",
        )
    )

    rows = collect_sorted_by_id(
        identify_language(
            make_documents(spark, [text for _, text in cases]),
            train_sample_dictionaries(spark),
        )
    )

    assert [row.language for row in rows] == [lang for lang, _ in cases]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark):
    texts = [generate_text(1, 400, "αβ γδ εζ ηθ ικ λμ"), None, "", "12 + 34 = 46 😀 ½"]
    unknown_lang_row, *non_alpha_rows = collect_sorted_by_id(
        identify_language(
            make_documents(spark, texts), train_sample_dictionaries(spark)
        )
    )
    assert (
        unknown_lang_row.language == "und" and unknown_lang_row.best_lang in SYLLABLES
    )
    assert {(row.best_lang, row.language, row.score) for row in non_alpha_rows} == {
        ("und", "und", 0)
    }


def test_ties_break_alphabetically_and_no_dictionaries_returns_undetermined(spark):
    docs = make_documents(spark, ["some words"])
    tie = identify_language(
        docs, {"zz": b"some words here", "yy": b"some words here"}
    ).first()
    assert (tie.best_lang, tie.margin, tie.language) == ("yy", 0, "und")
    assert identify_language(docs, {"zz": b"unrelated"}).first().best_lang == "zz"
    assert identify_language(docs, {}).first().best_lang == "und"


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, configure):
    dictionaries = train_sample_dictionaries(
        spark, max_examples=5, max_total_examples=9
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert train_sample_dictionaries(spark, max_examples=3) == dictionaries
    assert list(dictionaries) == list(SYLLABLES) and len(dictionaries["aa"]) <= 3 * 513
