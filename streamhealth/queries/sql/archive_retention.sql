SELECT file_path, feed, size_bytes FROM archived_files WHERE contains(name, '2020_03_07_')
