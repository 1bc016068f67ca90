SELECT request_id, model_version,
       array_to_string([
           CASE piece WHEN '{{' THEN '{' WHEN '}}' THEN '}'
                      WHEN '{products}' THEN array_to_string(products, chr(10)) ELSE piece END
           FOR piece IN regexp_extract_all(prompt_template, '\{\{|\}\}|\{products\}|[^{}]+|[{}]')
       ], '') AS prompt,
       length(prompt)::INTEGER AS prompt_length
FROM ${request_lists}, judge_models
WHERE products IS NOT NULL
