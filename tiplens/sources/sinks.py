"""Result sinks: bounded collection, previews and table writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def collect_result(df: DataFrame, max_rows: int = 100_000):
    """Bring a small result to the driver as pandas, refusing large ones.

    Only ``max_rows + 1`` rows are ever fetched, so an unexpectedly large
    result fails fast instead of exhausting driver memory.
    """
    pdf = df.limit(max_rows + 1).toPandas()
    if len(pdf) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; write it with write_table instead")
    return pdf


def preview_result(df: DataFrame, keys: Sequence[str] = (), n: int = 20) -> None:
    """Print the first ``n`` rows of a summary, ordered by ``keys`` when given."""
    (df.orderBy(*keys) if keys else df).show(n, truncate=False)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                mode: str = "errorifexists", dynamic: bool = False) -> None:
    """Write ``df`` to ``path`` as Parquet (or CSV with a header row).

    By default an existing ``path`` is an error, so nothing already there is
    removed; ``mode="overwrite"`` replaces it.  With ``dynamic=True`` an
    overwrite replaces only the partitions present in ``df``, which makes
    re-running one partition's load idempotent.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_mode(replace: bool) -> str:
    """The write mode for a caller's choice to replace earlier output."""
    return "overwrite" if replace else "errorifexists"


def export_result(df: DataFrame, path: str, fmt: str = "parquet", replace: bool = False) -> None:
    """Save the table behind a chart or report; with ``replace`` an earlier
    output at ``path`` is replaced, otherwise an existing path is an error."""
    write_table(df, path, fmt=fmt, mode=write_mode(replace))
