import gzip
import hashlib
import io
import random
import re
import zlib

import pyarrow as pa

from citypulse.llm import warc


def round_trip(spark, rows, range_bytes):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archives = warc.write_archives(warc.mark_revisits(pages.repartition(3)), warc.new_archive_folder(spark))
    return warc.read_archives(archives, range_bytes=range_bytes).collect()


def test_round_trip_in_small_ranges(spark):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("abcdé <>\n") for _ in range(n)) for n in (0, 1, 99, 100, 5000, 400_000)]
    rows = [(i, f"http://a.b/{i}\r\nX: y" if i else None, texts[i % 6], "z") for i in range(40)] + [(90, "u", None, "z")]
    found = {int(r["record_id"]): r for r in round_trip(spark, rows, 1000)}
    assert sorted(found) == sorted(r[0] for r in rows)
    for i, _, text, _ in rows:
        data, r = (text or "").encode(), found[i]
        assert (r["payload_length"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        if len(data) >= 100 and i >= 6:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", str(i % 6), None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)


def test_ranges_own_the_records_that_start_in_them():
    def member(i):
        row = {"id": i, "url": "u", "payload": warc.MAGIC * 5 + bytes([i]), "digest": "", "refers_to": None}
        packed = zlib.compressobj(0, zlib.DEFLATED, 31)  # stored, so the magic number shows inside
        return packed.compress(warc._record(row, '2020-01-02T03:04:05Z')) + packed.flush()

    data = b"".join(map(member, range(30)))
    for step in (1, 37, 1000, 10**6):
        file = pa.PythonFile(io.BytesIO(data), mode="r")
        found = [r["record_id"] for s in range(0, len(data), step)
                 for r in warc.records_from(file, len(data), s, s + step)]
        assert found == [str(i) for i in range(30)]


def test_no_pages(spark):
    assert round_trip(spark, [], 1000) == []


def test_every_record_has_the_mandatory_fields(spark):
    pages = spark.createDataFrame([(i, "http://a.b/", "same text " * 20) for i in range(3)], "page_id long, url string, html string")
    folder = warc.new_archive_folder(spark)
    assert folder.startswith("file:///")
    names = warc.write_archives(warc.mark_revisits(pages).coalesce(1), folder).collect()
    with gzip.open(names[0]["path"].removeprefix("file://")) as file:
        records = file.read().decode().split("WARC/1.1\r\n")[1:]
    assert len(records) == 3
    for record in records:
        fields = dict(line.split(": ", 1) for line in record.partition("\r\n\r\n")[0].split("\r\n"))
        assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= set(fields)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
