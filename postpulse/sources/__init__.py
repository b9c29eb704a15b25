"""Sources and sinks: the post archive, landed feed lines, and report files."""
