"""Readers and writers: ratings exports, sensor payloads and topics, logs, sheets, metrics."""
