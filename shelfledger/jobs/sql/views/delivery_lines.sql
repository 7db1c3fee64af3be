SELECT doc_name, customer_name, docstatus, generate_subscripts(note_lines, 1)::INT AS line_no,
       unnest(note_lines, recursive := true)
FROM delivery_notes
