"""Report and change-job plans over the hospital tables, one module per subject."""
