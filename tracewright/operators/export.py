"""Serialising nets: one PNML or Graphviz DOT document per log.

Each node and arc becomes a text fragment in its own row; the fragments of
a log are then joined in id order.  A document's size follows the size of
its net, never the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions.text import dot_escape, xml_escape

PNML_HEAD = ('<?xml version="1.0" encoding="UTF-8"?>\n<pnml><net id="net1" '
             'type="http://www.pnml.org/version-2009/grammar/pnmlcoremodel">'
             '<name><text>Petri net (Alpha)</text></name><page id="n0">')
PNML_TAIL = "</page><finalmarkings/></net></pnml>"


def _id_number(col: str):
    return F.substring(F.col(col), 2, 1 << 20).cast("bigint")


def _join_fragments(frags: DataFrame, head, tail) -> DataFrame:
    body = frags.groupBy("log_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("grp", "ord", "frag"))), lambda x: x["frag"]), "").alias("body"))
    return body.select(F.col("log_id").alias("key"), F.concat(head, F.col("body"), tail).alias("value"))


def pnml_documents(net) -> DataFrame:
    """(key = log_id, value = PNML text) for every net of an :class:`AlphaNet`."""
    places = net.places.select("log_id", F.lit(0).alias("grp"), _id_number("place_id").alias("ord"), F.concat(
        F.lit('<place id="'), F.col("place_id"), F.lit('"><name><text>'), xml_escape(F.col("label")),
        F.lit("</text></name>"),
        F.when(F.col("tokens") > 0, F.concat(F.lit("<initialMarking><text>"), F.col("tokens").cast("string"),
                                             F.lit("</text></initialMarking>"))).otherwise(F.lit("")),
        F.lit("</place>")).alias("frag"))
    trans = net.transitions.select("log_id", F.lit(1).alias("grp"), _id_number("transition_id").alias("ord"), F.concat(
        F.lit('<transition id="'), F.col("transition_id"), F.lit('"><name><text>'), xml_escape(F.col("activity")),
        F.lit("</text></name></transition>")).alias("frag"))
    arcs = net.arcs.select("log_id", F.lit(2).alias("grp"), F.xxhash64("source_id", "target_id").alias("ord"), F.concat(
        F.lit('<arc id="a_'), F.col("source_id"), F.lit("_"), F.col("target_id"), F.lit('" source="'),
        F.col("source_id"), F.lit('" target="'), F.col("target_id"),
        F.lit('"><name><text>1</text></name><arctype><text>normal</text></arctype></arc>')).alias("frag"))
    return _join_fragments(places.unionByName(trans).unionByName(arcs), F.lit(PNML_HEAD), F.lit(PNML_TAIL))


def dot_documents(net) -> DataFrame:
    """(key = log_id, value = DOT digraph) for every net of an :class:`AlphaNet`."""
    places = net.places.select("log_id", F.lit(0).alias("grp"), _id_number("place_id").alias("ord"), F.concat(
        F.lit("  "), F.col("place_id"), F.lit(' [shape=circle, label="'), dot_escape(F.col("label")), F.lit('"'),
        F.when(F.col("tokens") > 0, F.concat(F.lit(', xlabel="'), F.repeat(F.lit("●"), F.col("tokens")),
                                             F.lit('", tokens='), F.col("tokens").cast("string"))).otherwise(F.lit("")),
        F.lit("];\n")).alias("frag"))
    trans = net.transitions.select("log_id", F.lit(1).alias("grp"), _id_number("transition_id").alias("ord"), F.concat(
        F.lit("  "), F.col("transition_id"), F.lit(' [shape=box, label="'), dot_escape(F.col("activity")),
        F.lit('"];\n')).alias("frag"))
    arcs = net.arcs.select("log_id", F.lit(2).alias("grp"), F.xxhash64("source_id", "target_id").alias("ord"), F.concat(
        F.lit("  "), F.col("source_id"), F.lit(" -> "), F.col("target_id"), F.lit(";\n")).alias("frag"))
    return _join_fragments(places.unionByName(trans).unionByName(arcs),
                           F.lit("digraph net {\n  rankdir=LR;\n"), F.lit("}\n"))


#: Names and definitions of the standard event-log extensions by prefix.
XES_EXTENSION_NAMES = {"time": "Time", "lifecycle": "Lifecycle", "concept": "Concept"}
XES_TAIL = "</log>\n"


def _attribute(kind: str, key: str, value) -> F.Column:
    return F.concat(F.lit(f'<{kind} key="{key}" value="'), value, F.lit('"/>'))


def xes_traces(events: DataFrame) -> DataFrame:
    """(log_id, case_id, n_events, trace_xml): each case as one XES trace element, without line breaks.

    ``events`` has the columns of :func:`~tracewright.operators.traces.xes_events`.
    Times are written in UTC, the session's zone.
    """
    event = F.concat(
        F.lit("<event>"), _attribute("string", "concept:name", xml_escape(F.col("concept_name"))),
        _attribute("string", "lifecycle:transition", F.col("lifecycle_transition")),
        _attribute("date", "time:timestamp", F.date_format("time_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSS'+00:00'")), F.lit("</event>"))
    traces = events.select("log_id", "case_id", "seq", event.alias("xml")).groupBy("log_id", "case_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.array_sort(F.collect_list(F.struct("seq", "xml"))).alias("events"))
    return traces.select("log_id", "case_id", "n_events", F.concat(
        F.lit("<trace>"), _attribute("string", "concept:name", xml_escape(F.col("case_id"))),
        F.array_join(F.transform("events", lambda e: e["xml"]), ""), F.lit("</trace>")).alias("trace_xml"))


def xes_heads(headers: DataFrame) -> DataFrame:
    """(log_id, head): what stands before the traces of each log's XES file; ``XES_TAIL`` follows them."""
    names = F.create_map(*[F.lit(x) for pair in XES_EXTENSION_NAMES.items() for x in pair])
    extensions = F.array_join(F.transform("extensions", lambda x: F.concat(
        F.lit('<extension name="'), names[x], F.lit('" prefix="'), x, F.lit('" uri="http://www.xes-standard.org/'), x, F.lit('.xesext"/>'))), "")
    return headers.select("log_id", F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<log xes.version="1.0" xmlns="http://www.xes-standard.org/">'), extensions,
        F.lit('<classifier name="Event Name" keys="'), F.col("classifier"), F.lit('"/>'),
        _attribute("string", "concept:name", xml_escape(F.col("log_id"))),
        _attribute("string", "lifecycle:model", F.col("lifecycle_model")), F.lit("\n")).alias("head"))
