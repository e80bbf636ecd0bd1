"""Readers for logs, identity exports, tenant maps and directories of tables."""
