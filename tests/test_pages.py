"""Parsing of single page records."""

from linkrank.sources.pages import pages


def test_first_title_and_text_count(spark):
    xml = ("<page><title>First</title><title>Second</title>"
           "<revision><text>one</text><text>two</text></revision><revision><text>old</text></revision></page>")
    assert [tuple(r) for r in pages(spark.createDataFrame([(xml,)], "xml string")).collect()] == [("First", "one")]
