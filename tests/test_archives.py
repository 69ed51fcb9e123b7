"""Listings from zip archives and extracted folders: exact round trips against Python's zipfile."""

from __future__ import annotations

import hashlib
import os
import zipfile

import pytest

from heplens.sources import archives


def make_archive(folder: str, name: str, members: dict[str, bytes]) -> str:
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("Tau_Dataset/", b"")
        for member, data in members.items():
            zf.writestr(member, data)
    return path


# Made-up member bytes and names for the test; several entries are deliberately unsafe.
MEMBERS = {
    "Tau_Dataset/Train/0/00000000.png": b"\x89PNG fake 0" * 50,
    "Tau_Dataset/Train/1/00000001.png": bytes(range(256)) * 40,
    "Tau_Dataset/Test/0/00000002.png": b"",
    "Tau_Dataset/notes.txt": "café über".encode(),
    "../escape.png": b"outside",
    "Tau_Dataset/../../escape2.png": b"outside",
    "/absolute.png": b"outside",
}
SAFE = {k: v for k, v in MEMBERS.items() if ".." not in k and not k.startswith("/")}


@pytest.fixture()
def zips(scratch):
    first = make_archive(scratch, "Tau_Dataset.zip", MEMBERS)
    second = make_archive(scratch, "Top_small.zip", {f"Top/Train/1/{i:08d}.png": bytes([i]) * (i + 1)
                                                   for i in range(30)})
    return scratch, first, second


def test_extract_archives_round_trip(spark, zips):
    folder, first, second = zips
    got = archives.extract_archives(spark, os.path.join(folder, "*.zip"), "file:/data/",
                                    rename={"Tau_Dataset": "Tau"}, members_per_task=7).collect()
    by_path = {r["path"]: r for r in got}
    want = {f"file:/data/Tau/{k.split('/', 1)[1]}": (v, "Tau_Dataset.zip") for k, v in SAFE.items()}
    want.update({f"file:/data/Top/Train/1/{i:08d}.png": (bytes([i]) * (i + 1), "Top_small.zip") for i in range(30)})
    assert set(by_path) == set(want)
    for path, (data, archive) in want.items():
        row = by_path[path]
        assert bytes(row["content"]) == data and row["n_bytes"] == len(data) and row["archive"] == archive
        assert row["modified"] is not None


def tree(folder):
    return {os.path.relpath(os.path.join(at, name), folder): open(os.path.join(at, name), "rb").read()
            for at, _, names in os.walk(folder) for name in names}


def test_unpacked_tree_equals_the_members_and_a_rerun_leaves_it(spark, zips, scratch):
    folder, _, _ = zips
    target = os.path.join(folder, "tree", "data")
    rename = {"Tau_Dataset.zip": {"Tau_Dataset": "Tau"}}
    for _ in range(2):
        rows = archives.unpack_archives(spark, os.path.join(folder, "*.zip"), target, rename, members_per_task=7).collect()
        want = {f"Tau/{k.split('/', 1)[1]}": v for k, v in SAFE.items()}
        want |= {f"Top/Train/1/{i:08d}.png": bytes([i]) * (i + 1) for i in range(30)}
        assert tree(os.path.dirname(target)) == {f"data/{k}": v for k, v in want.items()}
        assert {r.path: (r.n_bytes, r.sha256) for r in rows if r.status == "extracted"} == {
            k: (len(v), hashlib.sha256(v).hexdigest()) for k, v in want.items()}
        assert {tuple(r)[1:] for r in rows if r.status == "rejected"} == {
            (m, "rejected", None, None, None) for m in set(MEMBERS) - set(SAFE)}


def test_failed_unpacking_leaves_no_files(spark, scratch):
    path = make_archive(scratch, "broken.zip", {f"a/{i}.png": b"made-up bytes" * 50 for i in range(20)})
    raw = bytearray(open(path, "rb").read())
    at = raw.index(b"a/19.png") + 12
    raw[at:at + 8] = b"\xff" * 8  # deliberately corrupted for the test
    open(path, "wb").write(raw)
    with pytest.raises(Exception):
        archives.unpack_archives(spark, path, os.path.join(scratch, "out"), members_per_task=5)
    assert tree(os.path.join(scratch, "out")) == {}


def test_member_listing_has_no_content_and_skips_directories(spark, zips):
    folder, first, _ = zips
    members = archives.list_archive_members(spark, first)
    assert "content" not in members.columns
    names = {r["member"] for r in members.collect()}
    assert names == set(MEMBERS)


@pytest.mark.parametrize("name,expected", [
    ("a/b.png", "a/b.png"), ("a/", None), ("../a.png", None), ("a/../b.png", None), ("/a.png", None),
    ("a//b.png", None), ("a\\b.png", None), ("Tau_Dataset/x.png", "Tau/x.png"),
])
def test_safe_member_path(name, expected):
    assert archives.safe_member_path(name, {"Tau_Dataset": "Tau"}) == expected


def test_scan_image_folder_matches_extracted_files(spark, zips):
    folder, first, _ = zips
    out = os.path.join(folder, "extracted")
    for member, data in SAFE.items():
        target = os.path.join(out, member)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(data)
    rows = archives.scan_image_folder(spark, os.path.join(out, "Tau_Dataset"), "Tau_Dataset.zip").collect()
    got = {r["path"].split("/Tau_Dataset/", 1)[1]: bytes(r["content"]) for r in rows}
    # Spark's file sources skip zero-byte files.
    assert got == {k.split("/", 1)[1]: v for k, v in SAFE.items() if v}
    assert {r["archive"] for r in rows} == {"Tau_Dataset.zip"}
    pngs = archives.scan_image_folder(spark, os.path.join(out, "Tau_Dataset"), glob="*.png").collect()
    assert len(pngs) == 2


def test_each_scan_lists_only_new_samples(spark, scratch):
    def add(*paths):
        for path in paths:
            os.makedirs(os.path.dirname(f"{scratch}/tree/{path}"), exist_ok=True)
            with open(f"{scratch}/tree/{path}", "wb") as file:
                file.write(b"x" * (len(path) % 3))

    def scan(number):
        rows = archives.scan_new_samples(spark, f"{scratch}/tree", f"{scratch}/scans", number).collect()
        assert all(r.scan == number and r.n_bytes == len(r.path) % 3 for r in rows)
        assert all(r.path.startswith(f"{r.dataset}/{r.split}/{r.class_name}/") for r in rows)
        return sorted(r.path for r in rows)

    first = ["Tau/Test/0/_b [1].PNG", "Tau/Train/0/a b.png", "Tau/Train/0/é%20.png", "Tau/Train/1/" + "n" * 240 + ".png"]
    add(*first, "Tau/Train/0/notes.txt", "Tau/Train/.hidden/a.png", "Tau/Other/0/a.png", "Tau/a.png", "Tau/Train/0/x/a.png")
    assert scan(1) == first
    assert scan(2) == []
    add("Tau/Train/0/c.png", "Top/Test/1/a b.png")
    assert scan(3) == ["Tau/Train/0/c.png", "Top/Test/1/a b.png"]
    assert scan(3) == ["Tau/Train/0/c.png", "Top/Test/1/a b.png"] and scan(4) == []
