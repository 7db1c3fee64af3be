SELECT seq, file_path, p.doc, p.i::BIGINT AS doc_position, p.n::BIGINT AS planned, p.message
FROM (SELECT *, regexp_extract(line_text, '^\[(.*?)\] (\d+)/(\d+) \| (.*)$', ['doc', 'i', 'n', 'message']) AS p
      FROM input_files WHERE file_kind = 'run_log')
WHERE p.i <> ''
