"""Model tables, marts, reports and named queries."""
