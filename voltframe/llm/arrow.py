"""One pass over text rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, columns: Sequence[Column], schema: str, start_task: Callable[[], Callable],
             keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` as they are, then those of ``schema`` computed from ``columns``.

    ``start_task`` runs once per task and returns a function that gets each
    batch's ``columns`` as Python lists and returns one list per column of
    ``schema`` (as long as the batch if anything is kept).  Automata and
    tokenizers are thus set up once per task, and memory holds one batch, whose
    size Spark bounds.  A kept column that ``schema`` names too is replaced.
    """
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema

    made = StructType.fromDDL(schema)
    kept = [name for name in keep if name not in made.names]
    taken = df.select(*(F.col(f"`{name}`") for name in kept), *(c.alias(f"__in{i}") for i, c in enumerate(columns)))
    out = StructType(taken.schema.fields[:len(kept)] + made.fields)
    types = [field.type for field in to_arrow_schema(out)]
    names, n = out.names, len(kept)

    def run(batches):
        step = start_task()
        for batch in batches:
            same = [c if c.type == t else c.cast(t) for c, t in zip(batch.columns[:n], types)]
            new = [pa.array(values, t) for values, t in zip(step(*(c.to_pylist() for c in batch.columns[n:])), types[n:])]
            yield pa.RecordBatch.from_arrays(same + new, names=names)

    return taken.mapInArrow(run, out)


def shared_object(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send an object to all tasks; they get it by calling the result.

    It travels as bytes that hold its class too, so workers need not have this
    package.  A worker process unpacks it once, and its tasks share it.
    """
    shared = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get():
        held = shared.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held["packed"])
        return held["value"]

    return get


def in_groups(texts: Iterable[str], most_chars: int) -> Iterator[list[str]]:
    """Runs of texts that end once they hold ``most_chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group
