"""Tests for title and description extraction from synthetic HTML, some deliberately malformed."""

import random
import time

from pyspark.sql import functions as F

from dateline.functions.markup import extract_page_description, extract_page_title
from tests.support import brute_force
from tests.support.compare import evaluate

META = '<meta name="description" content="D">'

CASES = {
    f"<head><title>T</title>{META}</head>": ("T", "D"),
    f"<head><title>T</title>{META}": ("T", "D"),
    f"<title>T</title>{META}": (None, None),
    f"<header><title>T</title>{META}</header>": (None, None),
    f"<head></head><title>T</title>{META}": (None, None),
    f"<title>before</title><head>{META}</head><p><head><title>T</title>": ("T", "D"),
    "<HEAD lang=en><TITLE id='>'> T\n</TITLE ><META CONTENT=D NAME=description>": (
        " T\n",
        "D",
    ),
    "<head><meta\ncontent = 'a \"b\" >' name = 'description' />": (None, 'a "b" >'),
    '<head><meta name="description"content="it\'s">': (None, "it's"),
    "<head><meta name=description content=a/b=c>": (None, "a/b=c"),
    '<head><title></title><meta name="description" content="">': ("", ""),
    '<head><meta name="description" content>': (None, ""),
    f'<head><meta name="description">{META}': (None, None),
    f'<head><meta name="Description" content="x"><meta name="description " content="x">{META}': (
        None,
        "D",
    ),
    f'<head><meta data-name="description" content=x><metal name="description">{META}': (
        None,
        "D",
    ),
    '<head><meta data-content="x" alt="content=y" name="description" content="D">': (
        None,
        "D",
    ),
    f"<head><meta alt='name=\"description\"' content='x'>{META}": (None, "D"),
    f"<head><link title='<title>x</title>{META}</head>'><title>T</title>": ("T", None),
    f"<!-- <head> --><title>x</title><head><!-- </head>{META} --><title>T</title>": (
        "T",
        None,
    ),
    f"<head><script>'</head><title>x</title>'</script><style>{META}</style><title>T": (
        "T",
        None,
    ),
    f"<head><!--><title>T</title><!--->{META}": ("T", "D"),
    f'<head><script src="a.js"/><title>T</title><style />{META}': ("T", "D"),
    f"<head><script src=a.js/><title>x</title></script>{META}": (None, "D"),
    f"<head><!-- never closed <title>x</title>{META}": (None, None),
    f"<head><script>never closed <title>x</title>{META}": (None, None),
    f"<head><title>a < b</title><title>second</title>{META}": ("a < b", "D"),
    f"<head><title>open{META}</head>": ("open", "D"),
    "<head><title>A<!-- </title> --> <b class='>'>bold</b> one</title>": (
        "A bold one",
        None,
    ),
    "<head><title>open</head><body><svg><title>icon</title>": ("open", None),
    '<head><title>T</title><meta name="description" content="cut': ("T", None),
    "<head><title>&amp;amp; &#8211;&#x27;&nbsp;&apos;&copy &nope; &</title>": (
        "&amp; \u2013'\u00a0'© &nope; &",
        None,
    ),
    f"<head><title>&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;</title>": (
        "\ufffdA\ufffd",
        None,
    ),
    '{"error": "slow down"}': (None, None),
    "": (None, None),
    None: (None, None),
}


def extract_page_metadata(spark, pages):
    metadata = evaluate(
        spark,
        lambda page: F.array(extract_page_title(page), extract_page_description(page)),
        pages,
    )
    return [tuple(pair) for pair in metadata]


def test_metadata_extraction_edge_cases(spark):
    assert dict(zip(CASES, extract_page_metadata(spark, list(CASES)))) == CASES


def test_random_markup_matches_stdlib_parser(spark):
    fragments = [
        "<head>",
        "<HEAD a='>'>",
        "</head>",
        "<header>",
        "<title>T{}</title>",
        "<title lang=en>&lt;{}&gt;</title>",
        '<meta name="description" content="D{}">',
        "<meta content='&quot;{}' name=description />",
        '<meta name="description">',
        '<meta property="og:description" content="{}">',
        "<!-- <title>{}</title> </head> -->",
        '<script src="x">"<head><title>{}</title>"</script>',
        '<style>/* <meta name="description" content="{}"> */</style>',
        '<a href="<title>{}">',
        "<!DOCTYPE html>",
        " 1 < 2 ",
    ]
    rng = random.Random(3)
    pages = [
        "".join(
            fragment.format(n)
            for n, fragment in enumerate(rng.choices(fragments, k=12))
        )
        for _ in range(3000)
    ]
    assert extract_page_metadata(spark, pages) == [
        tuple(brute_force.parse_metadata(page).values()) for page in pages
    ]


def test_large_pathological_pages_parse_in_linear_time(spark):
    fillers = [
        "<i a='b' c=d>",
        "<",
        "<!--",
        "<a ",
        '<meta name="x" ',
        "<script>",
        "</head><head>",
    ]
    pages = [
        f"<head>{filler * 200_000}></script>--><title>T</title>{META}"
        for filler in fillers
    ]
    start_time = time.monotonic()
    assert extract_page_metadata(spark, pages) == [("T", "D")] * len(pages)
    assert time.monotonic() - start_time < 60
