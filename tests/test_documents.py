"""Card pages from document files, one of which can't be read."""

from tillroll.plans.star import cards_from_documents
from tillroll.sources.warehouse import Warehouse


def test_unreadable_files_are_reported(spark, tmp_path):
    def decode(content):  # the test's made-up format: every page ends with a form feed
        *pages, rest = content.decode().split("\f")
        if rest:
            raise ValueError("the last page is cut off")
        return enumerate(pages, 1)

    header = "card_number\texpiry_date\tcard_provider\tdate_payment_confirmed\n"
    page = header + "4000000000001\t12/30\tVisa\t2020-01-10\n"
    (tmp_path / "in" / "more").mkdir(parents=True)
    for name, text in {"a.doc": f"{page}\f{header}é\f", "more/A.doc": page + "\f" + header, "none.doc": ""}.items():
        (tmp_path / "in" / name).write_text(text)
    got = cards_from_documents(spark, str(tmp_path / "in"), decode, target=str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("A.doc", None, None, False), ("a.doc", 1, page, True), ("a.doc", 2, header + "é", True)]
    assert [r.card_number for r in Warehouse(spark, str(tmp_path / "out")).table("cards").collect()] == ["4000000000001"]
