"""Generation, storage, export, import and retention of the nightly police report."""
