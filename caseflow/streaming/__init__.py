"""Incremental jobs on Structured Streaming."""

from caseflow.streaming.routed import (audit_uploads_incremental, ingest_routed_incremental,
                                       read_audits, read_routed_report)
from caseflow.streaming.tickets import (ingest_tickets_incremental, read_ingested_tickets, read_sales_by_sport,
                                        read_totals, stream_case_sales, stream_sales_by_sport, stream_ticket_rejects)

__all__ = [
    "audit_uploads_incremental", "ingest_routed_incremental", "ingest_tickets_incremental", "read_audits",
    "read_ingested_tickets", "read_routed_report", "read_sales_by_sport", "read_totals", "stream_case_sales",
    "stream_sales_by_sport", "stream_ticket_rejects",
]
