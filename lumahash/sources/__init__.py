"""Sources and sinks: table reading, file listing and decoding, stored hashes, exports."""
