"""Models, SQL admission and ordering policies, query batches."""
