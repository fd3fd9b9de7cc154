"""Availability and success metrics for media streams, on Apache Spark.

Monitored services (components) export request counters per stream and host every hour. This
package loads the exports into 15-minute fact tables, handles late-arriving and duplicate rows, and
reports on the health of streams, hosts and software versions.
"""
