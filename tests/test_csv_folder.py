"""Chunking the CSV files of a folder that also holds other files."""

from chunkmill.plans import csv_chunks


def test_other_files_are_not_read_as_text(spark, tmp_path):
    (tmp_path / "a.CSV").write_bytes(b"h\r\n1\n2")
    (tmp_path / "picture.bin").write_bytes(b"\xff\xd8\x00\n")
    chunks = csv_chunks.chunk_csv_folder(spark, str(tmp_path)).collect()
    assert [(r.path, r.chunk_id, r.n_items, r.n_bytes) for r in chunks] == [("a.CSV", 0, 2, 6)]
