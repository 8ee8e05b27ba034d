"""Where feed lines come from: landing tables, landed files, prepared chunks."""
