"""Tests for joining match results back to their source documents."""

from pyspark.sql.functions import lit, udf

from hubbub.llm.documents import DOC_KEY, select_keyed_texts, rewrite_matched_texts
from tests.comparison import collect_sorted


def test_rewrite_runs_only_on_matched_documents(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def append_suffix(text, suffix):
        call_count.add(1)
        return text + (suffix or "")

    docs_df = spark.range(100).selectExpr(
        "-id AS extra", "if(id = 3, NULL, string(id)) AS text", "id AS doc_id"
    )
    matches_df = (
        select_keyed_texts(docs_df)
        .filter("doc_id = 7")
        .select(*DOC_KEY, lit("!").alias("ending"))
    )
    result_df = rewrite_matched_texts(
        docs_df, matches_df, lambda text, match: append_suffix(text, match.ending)
    )
    assert collect_sorted(result_df) == sorted(
        (-n, {3: None, 7: "7!"}.get(n, str(n)), n) for n in range(100)
    )
    assert call_count.value == 1
