"""Reports over the gold tables and the jobs that build and run them."""
