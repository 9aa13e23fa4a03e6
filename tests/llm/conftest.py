import pytest

from giftlens.llm.common import text_session

SCHEMA = "doc_id long, text string, lang string, x string, value int"
PROSE = (
    "the quick brown fox jumps over the lazy dog while seven other animals watch from a distance and wonder "
    "whether any of them could do the same on a rainy autumn morning in the hills"
)


@pytest.fixture
def docs(spark):
    """Build documents with extra columns whose names the operators use themselves."""
    text_session(spark)

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], SCHEMA)

    return build


@pytest.fixture
def odd_rows():
    """Made-up rows: null and empty texts, a null key, a repeated row, a very long text."""
    return [(1, None), (2, ""), (3, " \n\t"), (None, PROSE), (4, PROSE), (4, PROSE), (5, "word " * 50_000), (6, "ß 漢字 😀\n" * 3)]
