"""Rearranged texts against plain string slicing, and the way back."""

from hypothesis import given
from hypothesis import strategies as st

from textsift.llm.fill_in_middle import WideCharacters, fill_in_middle, rearranged, restored

TEXT = st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("ab<PSM>é語😀")))
DRAWS = st.tuples(*[st.integers(0, 2**32 - 1)] * 4)


@given(TEXT)
def test_code_points_are_found_in_bytes(text):
    wide = WideCharacters(text.encode())
    assert wide.length == len(text)
    assert [wide.byte(i) for i in range(len(text) + 1)] == [len(text[:i].encode()) for i in range(len(text) + 1)]


@given(TEXT, DRAWS)
def test_parts_equal_string_slices(text, draws):
    n, form, prefix, middle, output = rearranged(text.encode(), draws, 10, 20)
    assert n == len(text)
    if form == "plain":
        assert output.decode() == text and prefix is None and middle is None
        return
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    parts = [f"<P>{text[:a]}", f"<S>{text[b:]}"]
    assert (prefix, middle) == (a, b - a)
    assert output.decode() == "".join(parts if form == "psm" else parts[::-1]) + f"<M>{text[a:b]}"


def test_texts_come_back(spark):
    texts = ["", None, "a", "é", "語" * 5, "ends in <S", "> starts so", "holds <M> itself", "😀 mixed text\n" * 30_000, "<", "S>"]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(200)] + [(None, "no id", "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_in_middle(docs).withColumn("back", restored()).toPandas()
    want = {(i, text or "") for i, text, _ in rows if i is not None}
    known = made[made.id.notna()]
    assert set(zip(known.id.astype(int), known.back)) == want and len(made) == len(rows)
    assert set(made.form) == {"plain", "psm", "spm"}
    assert set(made[made.id.isna()].back) == {"no id"}
    assert fill_in_middle(docs.limit(0)).count() == 0
