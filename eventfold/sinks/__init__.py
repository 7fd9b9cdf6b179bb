"""Writers: staging tables, dated CSV exports, publishing and retention."""
