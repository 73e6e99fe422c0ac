import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nimbostar.llm.infilling import (
    InfillSettings,
    OffsetIndex,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import final_plan, collect_sorted_tuples


def example(doc_id: int | None, text: str | None, settings: InfillSettings) -> tuple:
    """Compute the expected fill-in-the-middle output row using plain Python strings."""
    text, sentinels = text or "", settings.sentinels
    units = (
        re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
        if settings.unit == "token"
        else list(text)
    )
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= settings.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    fim_format = "spm" if draws[3] % 100 < settings.suffix_first_percent else "psm"
    output = (
        "".join(context[::-1] if fim_format == "spm" else context)
        + sentinels.middle
        + middle
    )
    return doc_id, len(units), fim_format, len(prefix), len(middle), output, text


@given(st.text())
def test_offset_index_converts_all_positions_and_stores_only_multibyte_characters(text):
    index = OffsetIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = [len(text[:pos].encode()) for pos in range(len(text) + 1)]
    assert index.in_bytes(char_offsets).tolist() == byte_offsets
    assert (
        index.in_code_points(np.array(byte_offsets)).tolist() == char_offsets.tolist()
    )
    assert len(index) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize(
    "settings",
    [
        InfillSettings(),
        InfillSettings(percent=100),
        InfillSettings(7, 100, 50, "character", Sentinels("⟦pre⟧", "⟦suf⟧", "⟦mid⟧")),
    ],
)
def test_fill_in_middle_matches_reference_and_round_trips(spark, settings):
    rng = random.Random(0)
    fragments = [
        "a",
        "bc",
        " ",
        "\n\t",
        "é",
        "漢",
        "🙂",
        "\xa0",
        "<",
        "<P",
        "S>",
        "<M",
        ">",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS * 5, "a <S> b", "wörd 🙂\n" * 400_000, "x" * 5_000_000]
    rows = [
        *enumerate(texts, -3),
        (None, "no id at all"),
        (1, "an id that is taken"),
        (1, "an id that is taken"),
    ]
    result_df = fill_in_middle(documents(spark, rows), settings)
    actual = collect_sorted_tuples(
        result_df.withColumn(
            "restored", restore_text("output", "form", settings.sentinels)
        )
    )
    assert sorted(actual, key=repr) == sorted(
        (example(*row, settings) for row in rows), key=repr
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_runs_in_single_pass_and_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.range(1).selectExpr(
        "id as doc_id", "string(x'6120e2822062') as text"
    )
    result_df = fill_in_middle(
        invalid_utf8_df, InfillSettings(percent=100, unit="character")
    )
    assert collect_sorted_tuples(
        result_df.select("n", restore_text("output", "form").alias("text"))
    ) == [(5, "a � b")]
    plan = final_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert fill_in_middle(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("|P|", "<S>", "<M>"),
        ("ab", "bc", "x"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinel"):
        InfillSettings(sentinels=Sentinels(*marks))
