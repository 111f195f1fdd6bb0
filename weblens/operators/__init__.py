"""DataFrame-to-DataFrame reports, audits and analyses over parsed logs."""
