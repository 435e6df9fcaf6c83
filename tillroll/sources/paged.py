"""Card details delivered as the text layer of paged (PDF) documents.

Each page is one row; its text holds a header line and one tab-separated line per card. The
split into lines happens per page inside Spark, so a collection of documents is processed in
parallel page by page and no document ever has to fit one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARD_FIELDS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
CARD_HEADER = "\t".join(CARD_FIELDS)


def parse_card_pages(pages: DataFrame, text_col: str = "page_text") -> DataFrame:
    """One row per non-empty, non-header line of every page.

    ``line_number`` counts lines within the page from 1, header and blank lines included. A line
    with exactly four tab-separated cells is ``well_formed`` and yields its cells as text (empty
    cells as NULL); any other line yields NULL cells. Cells are not trimmed or changed.
    """
    lines = pages.select(
        "doc_name", "page_number",
        F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("pos", "line"),
    )
    lines = lines.where((F.col("line") != "") & (F.col("line") != CARD_HEADER))
    cells = F.split(F.col("line"), "\t", -1)
    well_formed = F.size(cells) == 4
    return lines.select(
        "doc_name", "page_number",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        *[F.when(well_formed, F.nullif(cells.getItem(i), F.lit(""))).alias(name)
          for i, name in enumerate(CARD_FIELDS)],
        well_formed.alias("well_formed"),
    )
