"""Column expressions for spans: structs with a ``start`` and an exclusive ``end``, measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_spans(spans: Column, end_fields: tuple[str, ...] = ("end",)) -> Column:
    """Merge overlapping spans, taking the maximum of each of ``end_fields`` and other fields from the earliest span."""

    def merge_next(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for name in end_fields:
            extended = extended.withField(name, F.greatest(last[name], span[name]))
        without_last = F.slice(acc, 1, F.size(acc) - 1)
        overlaps = span["start"] < last["end"]
        return F.when(overlaps, F.array_append(without_last, extended)).otherwise(
            F.array_append(acc, span)
        )

    sorted_spans = F.array_sort(
        spans, lambda left, right: F.signum(left["start"] - right["start"]).cast("int")
    )
    return F.aggregate(sorted_spans, F.slice(spans, 1, 0), merge_next)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text`` with ``replacement``. The spans must be sorted and non-overlapping."""

    def get_preceding_text(span: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return F.substring(text, start + 1, span["start"] - start)

    tail = F.substr(text, F.element_at(spans, -1)["end"] + 1)
    fragments = F.array_append(F.transform(spans, get_preceding_text), tail)
    return F.when(F.size(spans) > 0, F.array_join(fragments, replacement)).otherwise(
        text
    )
