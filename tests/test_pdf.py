"""Tests for PDF page counting on synthetic files, several of them deliberately corrupted."""

import zlib

from plantlake.operators.pdf import count_pages
from plantlake.staging import create_literal_df

CATALOG = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
PAGE = b"<</Type/Page/Parent 2 0 R>>"


def make_page_tree_node(*children):
    kids = b" ".join(b"%d 0 R" % child for child in children)
    return b"<</Type /Pages /Count 99 /Kids [" + kids + b"]>>"


def section(objects):
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return body + b"trailer\n<</Root 1 0 R>>\nstartxref\n0\n%%EOF\n"


def pdf(objects):
    return b"%PDF-1.5\n%\xe2\xe3\n" + section(objects)


def stream(header, content):
    return b"<<%s/Length %d>>\nstream\r\n%s\nendstream" % (
        header,
        len(content),
        content,
    )


def packed(objects, compress=zlib.compress):
    index, content = b"", b""
    for object_number, body in objects.items():
        index = index + b"%d %d " % (object_number, len(content))
        content = content + body
    header = b"/Type/ObjStm/N %d/First %d/Filter/FlateDecode" % (
        len(objects),
        len(index),
    )
    return stream(header, compress(index + content))


TWO_PAGES = CATALOG | {2: make_page_tree_node(3, 4), 3: PAGE, 4: PAGE}
FILES = {
    "flat": (pdf(TWO_PAGES), 2),
    "nested": (
        pdf(
            TWO_PAGES
            | {
                4: make_page_tree_node(5, 6, 7),
                5: PAGE,
                6: PAGE,
                7: make_page_tree_node(),
            }
        ),
        3,
    ),
    "list of children apart": (
        pdf(TWO_PAGES | {2: b"<</Kids 5 0 R>>", 5: b"[3 0 R]"}),
        1,
    ),
    "unused page": (pdf(TWO_PAGES | {9: PAGE}), 2),
    "page added later": (
        pdf(TWO_PAGES) + section({2: make_page_tree_node(3, 4, 5), 5: PAGE}),
        3,
    ),
    "object inside a stream": (
        pdf(TWO_PAGES | {9: stream(b"", b"endobj 2 0 obj [] endobj")}),
        2,
    ),
    "the word stream in a page": (
        pdf(TWO_PAGES | {3: b"<</T(upstream)/Type/Page>>"}),
        2,
    ),
    "compressed": (pdf({9: packed(TWO_PAGES)}), 2),
    "compression damaged": (pdf({9: packed(TWO_PAGES, lambda content: content)}), None),
    "cut": (pdf(TWO_PAGES)[:-20], None),
    "page missing": (pdf(CATALOG | {2: make_page_tree_node(3, 4), 3: PAGE}), None),
    "loop": (pdf(TWO_PAGES | {4: make_page_tree_node(2)}), None),
    "no pages": (pdf(CATALOG | {2: make_page_tree_node()}), None),
    "no catalog": (pdf({2: make_page_tree_node(3), 3: PAGE}), None),
    "not a PDF": (b"<html/>", None),
    "no bytes": (None, None),
}


def test_counts_pages_only_for_valid_pdfs(spark):
    rows = [(name, content) for name, (content, _) in FILES.items()]
    counts_df = count_pages(
        create_literal_df(spark, rows, "file_id string, file_bytes binary")
    )
    assert dict(counts_df.collect()) == {
        name: pages for name, (_, pages) in FILES.items() if pages
    }
