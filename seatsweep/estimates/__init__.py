"""Low-cost estimates over very large usage logs, using sketches, histograms and sampling."""
