"""Small file-to-table loads and multi-step table maintenance."""
