SELECT code AS class_code, term AS category FROM vocabularies WHERE vocabulary = 'category'
