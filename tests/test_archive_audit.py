"""The audit of telemetry archives. Damaged archives are made up from good ones by cutting them and changing bytes."""

from __future__ import annotations

import io
import json
import random
import zipfile

import pytest

from listenlake.plans import jobs

METHODS = {"stored": zipfile.ZIP_STORED, "deflated": zipfile.ZIP_DEFLATED, "bzip2": zipfile.ZIP_BZIP2, "lzma": zipfile.ZIP_LZMA}


def packed(method: int, **files: str | bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as z:
        for name, content in files.items():
            z.writestr(name.replace("__", "/").replace("_json", ".json").replace("_txt", ".txt"), content)
    return out.getvalue()


def readable(content: bytes) -> bool:
    """Whether every file can be unpacked, by reading them one after another."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return all(z.read(info) is not None for info in z.infolist())
    except Exception:  # the point of this check: whatever goes wrong, the archive is damaged
        return False


def one_object(content: bytes) -> bool:
    try:
        return isinstance(json.loads(content.decode("utf-8")), dict)
    except ValueError:
        return False


@pytest.fixture(scope="module")
def archives() -> dict[int, bytes | None]:
    rng = random.Random(4)
    good = {name: packed(m, deep__a_json=json.dumps({"n": list(range(400))}), b_json="[1]", c_json=b'{"x": "\xff"}', d_json="", e_json='{"a": 1} {}', n_txt="text " * 200) for name, m in METHODS.items()}
    made: list[bytes | None] = [*good.values(), packed(zipfile.ZIP_STORED), None, b"<html>later</html>", b"", packed(zipfile.ZIP_STORED, x_json='{"ok": true}')]
    for content in good.values():
        made.append(content[: len(content) // 2])
        for _ in range(25):
            changed = bytearray(content)
            for _ in range(rng.choice([1, 1, 8])):
                changed[rng.randrange(len(changed))] = rng.randrange(256)
            made.append(bytes(changed))
    return dict(enumerate(made))


def test_every_archive_has_a_status(spark, tmp_path, archives):
    data, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(list(archives.items()), "artifact_id long, content binary").repartition(4).write.parquet(f"{data}/artifact_archives.parquet")
    names = {i: "supportbot-telemetry-partial" if i == 8 else "SupportBot-Telemetry" for i in [*archives, 9999]}
    spark.createDataFrame([("o/r", 50 + i, i, name) for i, name in names.items()], "repo string, run_id long, artifact_id long, name string").write.parquet(f"{data}/run_artifacts.parquet")

    expected, files = {}, set()
    for i in names:
        content = archives.get(i)
        if names[i] == "supportbot-telemetry-partial":
            continue
        if content is None:
            expected[i] = ("missing", 0, 0)
        elif not readable(content):
            expected[i] = ("damaged", 0, 0)
        else:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                found = [(info.filename, one_object(z.read(info))) for info in z.infolist() if info.filename.endswith(".json")]
            files |= {(i, name) for name, fine in found if not fine}
            expected[i] = ("ok", len(found), sum(not fine for _, fine in found))
    assert {s for s, _, _ in expected.values()} == {"missing", "damaged", "ok"}
    for _ in range(2):
        checked = jobs.archive_audit_job(spark, data, out)
        assert {r.artifact_id: (r.status, r.json_files, r.bad_files) for r in checked.collect()} == expected
        assert checked.count() == len(expected)
        damaged = spark.read.parquet(f"{out}/damaged_archives").collect()
        assert sorted(r.artifact_id for r in damaged) == sorted(i for i, found in expected.items() if found[0] == "damaged")
        assert {(r.artifact_id, r.file_path) for r in spark.read.parquet(f"{out}/unreadable_files").collect() if r.file_path.endswith(".json")} == files
