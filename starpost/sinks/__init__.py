"""Writers: text lines, quoted CSV, quarantine tables, snapshots and topics."""
