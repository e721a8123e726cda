"""Session helpers: a configured local session for tools and tests, and code shipping."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: dict[int, set[str]] = {}


def ship_code(spark: SparkSession, *packages: str) -> None:
    """Make these top-level packages importable in Python tasks (once per context).

    Zips each package directory in memory, writes the zip to a fresh folder under the
    session's shared checkpoint folder and adds it with addPyFile, as `--py-files` would.
    """
    import importlib
    import io

    from ordermill.sinks.warehouse_store import scratch_root
    from ordermill.sources.fileio import open_filesystem

    sc = spark.sparkContext
    done = _SHIPPED.setdefault(id(sc), set())
    todo = [p for p in packages if p not in done]
    if not todo:
        return
    folder = scratch_root(spark, "pyfiles")
    for name in todo:
        pkg_dir = os.path.dirname(importlib.import_module(name).__file__)
        base = os.path.dirname(pkg_dir)
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
            for dirpath, _, files in os.walk(pkg_dir):
                if "__pycache__" in dirpath:
                    continue
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(dirpath, f)
                        z.write(full, os.path.relpath(full, base))
        target = f"{folder}/{name}.zip"
        fs, inner = open_filesystem(target)
        fs.create_dir(os.path.dirname(inner), recursive=True)
        with fs.open_output_stream(inner) as out:
            out.write(buf.getvalue())
        sc.addPyFile(target)
        done.add(name)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ordermill",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, UI off)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.driver.memory", "8g"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
