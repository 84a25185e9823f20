"""Raw page landing against a plain-Python replay of the requests, one after another."""

from __future__ import annotations

import json
import os
import re
import tempfile

import pytest

from rentlake.plans import ingestion
from rentlake.sources import Tables
from tests.conftest import data_root


def _kind(status, body):
    try:
        value = json.loads(body)
    except ValueError:
        return "error"
    if status == 200 and isinstance(value, list):
        return "data"
    if isinstance(value, dict) and status in (200, 404):
        return "end"
    return "error"


def _replay(requests, responses):
    """Expected manifest rows and final files, applying requests in id order."""
    final_pages = {}
    for r in responses:
        key = (r["run_id"], r["page"])
        if key not in final_pages or r["attempt"] > final_pages[key]["attempt"]:
            final_pages[key] = r
    manifest, files = {}, {}
    for q in sorted(requests, key=lambda q: q["request_id"]):
        rid, date, raw_dir = q["request_id"], q["date"], q["raw_dir"]
        if date is None or raw_dir is None:
            manifest[rid] = ("error", 0, "")
            continue
        written, page, status = [], 1, "error"
        while (rid, page) in final_pages:
            resp = final_pages[(rid, page)]
            kind = _kind(resp["http_status"], resp["body"])
            if kind == "end":
                status = "ok" if page > 1 else "error"
                break
            if kind == "error":
                break
            path = f"{raw_dir}/{date}_{page}.json"
            written.append(path)
            files[re.sub("/{2,}", "/", path)] = resp["body"]
            page += 1
        if status == "ok":
            folder = re.sub("/+$", "", raw_dir)
            stale = re.compile(re.escape(f"{folder}/{date}_") + r"(\d+)\.json$")
            for existing in list(files):
                m = stale.match(existing)
                if m and int(m.group(1)) > len(written):
                    del files[existing]
        manifest[rid] = (status, len(written), ", ".join(written))
    return manifest, files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_matches_sequential_replay(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    requests = [r.asDict() for r in t.load_requests.collect()]
    responses = [r.asDict() for r in t.api_pages.collect()]
    want_manifest, want_files = _replay(requests, responses)

    base = tempfile.mkdtemp(prefix="landing-")
    manifest = ingestion.land_raw_pages(spark, t.load_requests, t.api_pages, base).collect()
    got_manifest = {m["request_id"]: (m["status"], m["n_files"], m["files"]) for m in manifest}
    assert got_manifest == want_manifest
    for m in manifest:
        assert (m["error"] is None) == (m["status"] == "ok")

    got_files = {}
    for root, _, names in os.walk(base):
        for name in names:
            full = os.path.join(root, name)
            with open(full, encoding="utf-8") as f:
                got_files[os.path.relpath(full, base)] = f.read()
    assert got_files == want_files
