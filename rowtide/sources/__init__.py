"""Readers for change feeds, landed topics and table snapshots."""

from rowtide.sources.tables import (read_table, read_change_records, read_envelope_messages,
                                    read_upsert_messages, read_member_rows, read_order_rows,
                                    read_capture_list, stream_table, TABLE_SCHEMAS)

__all__ = ["read_table", "read_change_records", "read_envelope_messages",
           "read_upsert_messages", "read_member_rows", "read_order_rows",
           "read_capture_list", "stream_table", "TABLE_SCHEMAS"]
