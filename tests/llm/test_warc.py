import gzip
import io
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import evaluate_expression, sort_rows, collect_sorted_rows
from topicloom.llm.capture_index import CaptureIndex, url_key
from topicloom.llm.warc import read_warc, write_warc
from topicloom.llm.warc_format import read_records
from topicloom.sources.literal import create_literal_df

SHARED, SMALL = "é" * 500, "x" * 999
# The last payload mimics a WARC record boundary.
PAGES = [
    *[(n, f"https://site{n % 5}.example/{n}", f"<p>{n}</p>") for n in range(40)],
    *[(n, "http://hot.example/", SHARED) for n in range(40, 70)],
    *[(70, "http://www.Site1.example/small", SMALL)] * 2,
    (71, "http://東京.example/ü?q=1#top", SMALL),
    (72, None, None),
    (73, "no url", ""),
    (74, "http://long.example/", "ab" * 1_000_000),
    (None, "http://no-id.example/", SHARED),
    (40, "http://hot.example/", SHARED),
    (
        75,
        "http://a.example/\r\nPage-ID: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, "page_id long, url string, html string", rows)
    )


def expected_records(rows, resolved):
    def build_record(page_id, html):
        if html == SHARED and page_id not in (69, None):
            return page_id, "revisit", 69, html.encode() if resolved else b""
        return page_id, "response", None, (html or "").encode()

    return sort_rows(build_record(page_id, html) for page_id, _, html in rows)


def records(table):
    return collect_sorted_rows(table, "page_id", "record_type", "refers_to", "payload")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    captured_at = datetime(2024, 3, 1, 12, tzinfo=UTC)
    captures = write_warc(
        pages(spark, PAGES), f"{archive_dir}/warc", captured_at=captured_at
    )
    CaptureIndex.build(
        captures, f"{archive_dir}/index", block_entries=4, part_entries=20
    )
    return archive_dir


@pytest.fixture(scope="module")
def index(spark, archive):
    return CaptureIndex.load(spark, f"{archive}/index")


def test_pages_round_trip_via_index_fetch_and_full_scan(spark, archive, index):
    assert len(index.parts) > 2
    assert records(index.fetch(pages(spark, PAGES))) == expected_records(
        PAGES, resolved=True
    )
    assert records(read_warc(spark, f"{archive}/warc")) == expected_records(
        PAGES, resolved=False
    )


def test_lookup_matches_by_url_or_prefix(spark, index):
    def lookup_page_ids(*urls, **options):
        urls_df = create_literal_df(spark, "url string", [(url,) for url in urls])
        return [
            page_id
            for (page_id,) in collect_sorted_rows(
                index.lookup(urls_df, **options), "page_id"
            )
        ]

    assert lookup_page_ids(
        "SITE1.example:80/1#x", "site1.example/", "a.aa/", "z.zz/"
    ) == [1]
    assert lookup_page_ids("site1.example", "site1.example/1", prefix=True) == [
        *range(1, 40, 5),
        70,
        70,
    ]


def test_writes_valid_warc_with_revisits_referencing_original_response(archive):
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(archive).rglob("*.warc.gz")
    )
    headers = [record.fields for record in read_records(io.BytesIO(content))]
    (original,) = [fields for fields in headers if fields.get("page-id") == "69"]
    assert re.fullmatch("sha1:[A-Z2-7]{32}", original["warc-payload-digest"])
    assert {fields["warc-date"] for fields in headers} == {"2024-03-01T12:00:00Z"}
    assert {f.get("warc-refers-to") for f in headers} == {
        None,
        original["warc-record-id"],
    }
    assert content.count(SHARED.encode()) == 2
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(content[:-9])))


def test_url_key_starts_with_reversed_host(spark):
    urls = [
        "https://me@WWW.Blog.Example.com:443/A?b#c",
        "http://a.org:8080",
        "a.org?q",
        None,
    ]
    expected_keys = ["com,example,blog)/A?b", "org,a:8080)/", "org,a)/?q", ")/"]
    assert evaluate_expression(spark, url_key, urls) == expected_keys


def test_empty_input_builds_empty_index_and_existing_output_raises(spark, at):
    empty_index = CaptureIndex.build(
        write_warc(pages(spark, []), at("warc")), at("index")
    )
    assert empty_index.fetch(pages(spark, PAGES[:1])).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), at("warc"))
